"""Format mappings on hand-written documents (samples made up for the tests)."""

from pyspark.sql import functions as F

from feedweave.functions import xml as X
from feedweave.functions.text import slugify
from feedweave.operators import formats

AP_ENTRY = """<entry xmlns="http://www.w3.org/2005/Atom" xmlns:apcm="http://ap.org/schemas/03/2005/apcm"
       xmlns:apnm="http://ap.org/schemas/03/2005/apnm">
  <id>urn:publicid:ap.org:abc</id><updated>2016-02-12T15:30:00Z</updated>
  <link rel="enclosure" href="http://example.com/abc.xml"/>
  <link title="AP Article" href="http://example.com/abc"/>
  <apcm:ContentMetadata>
    <apcm:SubjectClassification Authority="AP Subject" Value="Weather"/>
    <apcm:SubjectClassification Authority="Other" Value="Ignored"/>
  </apcm:ContentMetadata>
  <apnm:NewsManagement><apnm:ManagementId>m-abc</apnm:ManagementId>
    <apnm:ManagementSequenceNumber>2</apnm:ManagementSequenceNumber></apnm:NewsManagement>
  <content><nitf xmlns="">
    <head><docdata><date.issue norm="20160212T153000Z"/></docdata></head>
    <body><body.head><hedline><hl1>Snow: who's ready?</hl1></hedline>
        <byline>By Staff</byline><distributor>Wire</distributor></body.head>
      <body.content><block id="Main"><p>First  <em>big</em> fall.</p><p>Second.</p></block>
        <media media-type="Photo">
          <media-metadata name="managementId" value="img1"/>
          <media-metadata name="OriginalFileName" value="snow day.v2.jpg"/>
          <media-reference name="AP Photo" mime-type="image/jpeg" source="http://example.com/s.jpg"/>
          <media-caption><p>A "cold" day</p></media-caption><media-producer>Staff</media-producer>
        </media></body.content></body></nitf></content>
</entry>"""

NITF_START = AP_ENTRY.index("<nitf")
APV_DOC = AP_ENTRY[NITF_START: AP_ENTRY.index("</content>")].replace('<nitf xmlns="">', "<nitf>")

RSS_ITEM = """<item><guid>http://example.com/1</guid><title>Markets</title>
  <description><![CDATA[<p>Up 125 points</p>]]></description></item>"""

MIGRATION = """<article><article_uid> m1 </article_uid><heading>Old  story</heading><byline>Staff</byline>
  <startdate>2010-05-01T08:00:00</startdate><siteid>3</siteid><body>Text</body><summary>Sum</summary>
  <images><image><imagepath>http://example.com/a.jpg</imagepath><asset_uid>a1</asset_uid>
    <caption>A view</caption></image></images></article>"""

HL2_ONLY = "<nitf><body><body.content><block id=\"Main\"><hl2>H</hl2></block></body.content></body></nitf>"


def mapped(spark, feed_type, xml):
    df = spark.createDataFrame([(feed_type, xml)], "feed_type string, xml string")
    d, p = X.read_doc(F.col("xml")), X.read_post(F.col("xml"))
    df = df.select("feed_type", d.alias("d"), p.alias("p"))
    return df.select(
        formats.dispatch(F.col("feed_type"), formats.STORY_MAPPINGS, F.col("d")).alias("story"),
        formats.dispatch(F.col("feed_type"), formats.POST_MAPPINGS, F.col("d"), F.col("p")).alias("post"),
        formats.dispatch(F.col("feed_type"), formats.POINTER_MAPPINGS, F.col("d")).alias("pointer"),
    ).first()


def test_ap(spark):
    r = mapped(spark, "AP", AP_ENTRY)
    assert (r.pointer.guid, r.pointer.link, r.pointer.token) == ("abc", "http://example.com/abc.xml", "2016-02-12T15:30:00Z")
    assert (r.story.guid, r.story.token, r.story.subjects) == ("m-abc", "2", ["Weather"])
    assert r.story.view_uri == "http://example.com/abc"
    assert r.post.date == "2016-02-12T15:30:00+00:00"
    assert r.post.content == "<p>First big fall.</p><p>Second.</p>"
    assert r.post.excerpt == "First big fall."
    assert r.post.sequence == 2
    img = r.post.images[0]
    assert (img.title, img.guid, img.type, img.caption) == ("snow day", "img1", "image/jpeg", '<p>A "cold" day</p>')


def test_apv(spark):
    r = mapped(spark, "APV", APV_DOC)
    assert r.story.guid == "20160212T153000ZSnowwhosready?"
    assert r.post.content == "<p>First  big fall.</p><p>Second.</p>"
    assert r.post.images[0].guid is None and r.post.sequence is None


def test_apv_pointer_keeps_whole_id(spark):
    assert mapped(spark, "APV", AP_ENTRY).pointer.guid == "urn:publicid:ap.org:abc"


def test_rss(spark):
    r = mapped(spark, "RSS", RSS_ITEM)
    assert (r.story.guid, r.story.title, r.story.subjects) == ("http://example.com/1", "Markets", [])
    assert (r.post.content, r.post.excerpt, r.post.date) == ("<p>Up 125 points</p>", "<p>Up 1", None)


def test_migration(spark):
    r = mapped(spark, "Migration", MIGRATION)
    assert (r.story.guid, r.story.title) == ("m1", "Old  story")
    assert (r.post.title, r.post.sequence) == ("Old story", 0)
    assert [(i.source, i.guid, i.caption) for i in r.post.images] == [("http://example.com/a.jpg", "a1", "A view")]


def test_headline_only_block(spark):
    r = mapped(spark, "APV", HL2_ONLY)
    assert (r.post.content, r.post.excerpt) == ("<p>H</p>", "HEADLINES ONLY")


def test_unknown_type_and_bad_xml(spark):
    assert mapped(spark, "Podcast", RSS_ITEM).story is None
    df = spark.createDataFrame([("<item><guid>",)], "xml string")
    assert df.select(X.read_doc(F.col("xml")).alias("d")).first().d.error is not None


def test_image_name_slug(spark):
    df = spark.createDataFrame([("snow day.v2.jpg",)], "n string")
    assert df.select(slugify("n")).first()[0] == "snow-day.v2.jpg"


def test_register_format_plugs_in_by_name(spark):
    formats.register_format(
        "Wire2",
        story=lambda d: formats.STORY_MAPPINGS["RSS"](d),
    )
    try:
        r = mapped(spark, "Wire2", RSS_ITEM)
        assert r.story.guid == "http://example.com/1"
        assert "Wire2_Story" in formats.known_mappings()
    finally:
        del formats.STORY_MAPPINGS["Wire2"]


def test_an_image_name_without_a_dot_gives_no_title(spark):
    names = spark.createDataFrame([("a.b.jpg",), ("plain",), ("",)], "name string")
    assert [r[0] for r in names.select(formats._image_title(names.name)).collect()] == ["a", "", ""]
