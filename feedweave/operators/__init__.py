"""DataFrame-in, DataFrame-out building blocks of the syndication pipeline."""
