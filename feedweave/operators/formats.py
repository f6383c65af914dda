"""Format mappings: documents of each feed type to pointers, stories and posts.

A document is read once by the XML helper (raw parts: first matches, whole
string values); everything here is a Spark projection over those parts.
`ns` is white-space normalization (trim and collapse space, tab, CR, LF);
missing nodes read as ''. Mappings are registered by name
(`{feedType}_MultiPhase`, `{feedType}_Story`, `{feedType}_WordPress`), so a
new format plugs in by adding entries to the registries below.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweave.functions import xml as X
from feedweave.functions.text import (
    after,
    before,
    clean_text as ns,
    headline_guid,
    nitf_date,
    to_int,
)

ATOM_ENTRY = f"{{{X.ATOM}}}entry"
AP_WIRE_PREFIX = "urn:publicid:ap.org:"



def _e() -> Column:
    return F.lit("")


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def _null() -> Column:
    return F.lit(None).cast("string")


def _no_images() -> Column:
    return F.array().cast(
        "array<struct<type:string,source:string,guid:string,name:string,title:string,caption:string,credit:string>>"
    )


def _s(c: Column) -> Column:
    return F.coalesce(c, _e())


# ---------------------------------------------------------------------------
# Pointers (MultiPhase items): struct(guid, title, token, link, subjects)


def _pointer(guid: Column, d: Column) -> Column:
    return F.struct(
        guid.alias("guid"),
        _s(d["atom_content"]).alias("title"),
        _s(d["atom_updated"]).alias("token"),
        _s(d["enclosure"]).alias("link"),
        F.coalesce(d["subjects"], _no_strings()).alias("subjects"),
    )


POINTER_MAPPINGS: dict[str, Callable[[Column], Column]] = {
    "AP": lambda d: _pointer(after(_s(d["atom_id"]), AP_WIRE_PREFIX), d),
    "APV": lambda d: _pointer(_s(d["atom_id"]), d),
}


# ---------------------------------------------------------------------------
# Stories: struct(guid, token, title, view_uri, subjects)


def _story(guid, token, title, view_uri, subjects) -> Column:
    return F.struct(
        guid.alias("guid"), token.alias("token"), title.alias("title"),
        view_uri.alias("view_uri"), subjects.alias("subjects"),
    )


def _ap_story(d: Column) -> Column:
    entry = d["root"] == F.lit(ATOM_ENTRY)
    return _story(
        ns(_s(d["mgmt_id"])),
        ns(_s(d["mgmt_seq"])),
        F.when(entry, _s(d["nitf_hl1"])).otherwise(_e()),
        _s(d["article_link"]),
        F.coalesce(d["subjects"], _no_strings()),
    )


def _apv_story(d: Column) -> Column:
    bare = d["root"] == F.lit("nitf")
    hl1 = F.when(bare, _s(d["nitf_hl1"])).otherwise(_e())
    norm = F.when(bare, _s(d["nitf_norm"])).otherwise(_e())
    return _story(headline_guid(norm, hl1), _e(), hl1, _e(), _no_strings())


STORY_MAPPINGS: dict[str, Callable[[Column], Column]] = {
    "AP": _ap_story,
    "APV": _apv_story,
    "RSS": lambda d: _story(_s(d["guid"]), _e(), _s(d["title"]), _e(), _no_strings()),
    "GenericXML": lambda d: _story(_s(d["cid"]), _e(), _s(d["headline"]), _e(), _no_strings()),
    "Migration": lambda d: _story(ns(_s(d["article_uid"])), _e(), _s(d["heading"]), _e(), _no_strings()),
}


# ---------------------------------------------------------------------------
# Posts: struct(guid, sequence, date, modified, title, byline, source,
#               content, excerpt, images)

IMAGE_FIELDS = ["type", "source", "guid", "name", "title", "caption", "credit"]


def _wrap_p(text: Column) -> Column:
    return F.concat(F.lit("<p>"), text, F.lit("</p>"))


def article_body(p: Column, normalize: bool = True) -> tuple[Column, Column]:
    """content and excerpt of NITF main blocks.

    content = every Main paragraph wrapped in <p>, then, when any Main block
    has an hl2, each Main block's first hl2 wrapped too. excerpt = the first
    paragraph, followed by `HEADLINES ONLY` when there is an hl2.
    """
    f = ns if normalize else (lambda c: c)
    paras = F.coalesce(p["paragraphs"], _no_strings())
    hl2s = F.coalesce(p["block_hl2"], _no_strings())
    has_hl2 = F.coalesce(p["has_hl2"], F.lit(False))
    body = F.array_join(F.transform(paras, lambda t: _wrap_p(f(t))), "")
    heads = F.when(has_hl2, F.array_join(F.transform(hl2s, lambda t: _wrap_p(f(t))), "")).otherwise(_e())
    first = F.when(F.size(paras) > 0, f(paras[0])).otherwise(_e())
    excerpt = F.concat(first, F.when(has_hl2, F.lit("HEADLINES ONLY")).otherwise(_e()))
    return F.concat(body, heads), excerpt


def _image_title(name: Column) -> Column:
    """The name up to its first dot; empty for a name without one."""
    return before(name, ".")


def _nitf_images(p: Column, with_guid: bool, normalize: bool) -> Column:
    f = ns if normalize else (lambda c: c)

    def one(ph):
        name = f(_s(ph["name"]))
        return F.struct(
            f(_s(ph["mime_type"])).alias("type"),
            f(_s(ph["source"])).alias("source"),
            (ns(_s(ph["guid"])) if with_guid else F.lit(None).cast("string")).alias("guid"),
            name.alias("name"),
            _image_title(name).alias("title"),
            F.array_join(F.transform(F.coalesce(ph["captions"], _no_strings()), lambda c: _wrap_p(ns(c))), "").alias("caption"),
            f(_s(ph["credit"])).alias("credit"),
        )

    return F.transform(F.coalesce(p["photos"], F.array()), one)


def _post(guid, sequence, date, modified, title, byline, source, content, excerpt, images) -> Column:
    return F.struct(
        guid.alias("guid"), sequence.cast("int").alias("sequence"), date.alias("date"),
        modified.alias("modified"), title.alias("title"), byline.alias("byline"),
        source.alias("source"), content.alias("content"), excerpt.alias("excerpt"),
        images.alias("images"),
    )




def _ap_post(d: Column, p: Column) -> Column:
    content, excerpt = article_body(p, normalize=True)
    return _post(
        ns(_s(d["mgmt_id"])), to_int(ns(_s(d["mgmt_seq"]))), nitf_date(p["norm"]), _null(),
        ns(_s(p["hl1"])), ns(_s(p["byline"])), ns(_s(p["distributor"])), content, excerpt,
        _nitf_images(p, with_guid=True, normalize=True),
    )


def _apv_post(d: Column, p: Column) -> Column:
    content, excerpt = article_body(p, normalize=False)
    story = _apv_story(d)
    return _post(
        story["guid"], F.lit(None), nitf_date(p["norm"]), _null(), _s(p["hl1"]), _s(p["byline"]),
        _s(p["distributor"]), content, excerpt, _nitf_images(p, with_guid=False, normalize=False),
    )


def _rss_post(d: Column, p: Column) -> Column:
    content = _s(p["description"])
    return _post(_s(d["guid"]), F.lit(None), _null(), _null(), _s(d["title"]), _null(), _null(),
                 content, before(content, "25"), _no_images())


def _generic_post(d: Column, p: Column) -> Column:
    return _post(_s(d["cid"]), F.lit(None), _s(p["first_pub"]), _s(p["created"]), _s(d["headline"]),
                 _null(), _null(), _s(p["body"]), _s(p["abstract"]), _no_images())


def _migration_post(d: Column, p: Column) -> Column:
    def one(img):
        uid = ns(_s(img["asset_uid"]))
        return F.struct(
            _null().alias("type"), ns(_s(img["imagepath"])).alias("source"), uid.alias("guid"),
            uid.alias("name"), uid.alias("title"), ns(_s(img["caption"])).alias("caption"),
            _null().alias("credit"),
        )

    return _post(
        ns(_s(d["article_uid"])), F.lit(0), ns(_s(p["startdate"])), _null(), ns(_s(d["heading"])),
        ns(_s(p["byline"])), ns(_s(p["siteid"])), ns(_s(p["body"])), ns(_s(p["summary"])),
        F.transform(F.coalesce(p["images"], F.array()), one),
    )


POST_MAPPINGS: dict[str, Callable[[Column, Column], Column]] = {
    "AP": _ap_post,
    "APV": _apv_post,
    "RSS": _rss_post,
    "GenericXML": _generic_post,
    "Migration": _migration_post,
}

STAGES = {"pointer": "MultiPhase", "story": "Story", "post": "WordPress"}


def register_format(
    feed_type: str,
    story: Callable[[Column], Column] | None = None,
    post: Callable[[Column, Column], Column] | None = None,
    pointer: Callable[[Column], Column] | None = None,
) -> None:
    """Plug in a new feed type: functions from the read document parts to the
    story, post and pointer structs (the same fields as the built-in ones).

    Registered names become `{feed_type}_Story`, `{feed_type}_WordPress` and
    `{feed_type}_MultiPhase`; every job dispatches on them by name.
    """
    if story is not None:
        STORY_MAPPINGS[feed_type] = story
    if post is not None:
        POST_MAPPINGS[feed_type] = post
    if pointer is not None:
        POINTER_MAPPINGS[feed_type] = pointer


def known_mappings() -> list[str]:
    return (
        [f"{t}_MultiPhase" for t in POINTER_MAPPINGS]
        + [f"{t}_Story" for t in STORY_MAPPINGS]
        + [f"{t}_WordPress" for t in POST_MAPPINGS]
    )


def dispatch(feed_type: Column, mappings: dict, *args: Column) -> Column:
    """Apply the mapping named by each row's feed type (one CASE, no per-type pass)."""
    out = None
    for name, fn in mappings.items():
        branch = fn(*args)
        out = F.when(feed_type == F.lit(name), branch) if out is None else out.when(feed_type == F.lit(name), branch)
    return out
