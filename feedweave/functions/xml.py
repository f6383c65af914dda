"""Vectorized XML helpers: the only Python on the data path.

Spark's XML functions cannot do two things the pipeline needs: cut a feed
into items that keep their exact source text (``from_xml`` returns decoded
mixed content, ``xpath`` fails the whole job on one bad document), and read
namespaced documents by URI with "first match, whole string value"
semantics. These helpers do exactly that and nothing more; every decision
about what the values mean (normalizing space, building guids, dates,
content and excerpts) is made afterwards with Spark expressions.

All helpers run inside Arrow-batched pandas functions, one batch of rows at a
time, with the standard-library expat parser. External DTDs and entities are
never fetched.
"""

from __future__ import annotations

import hashlib
import re
import xml.etree.ElementTree as ET
import xml.parsers.expat as expat
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T

ATOM = "http://www.w3.org/2005/Atom"
APCM = "http://ap.org/schemas/03/2005/apcm"
APNM = "http://ap.org/schemas/03/2005/apnm"

_SEP = "\x01"
# A start tag, with attributes whose values may hold '>'.
_START_TAG = re.compile(rb"""<[^\s/>]+(?:\s+[^\s=/>]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*(/?)>""")


class _Split:
    """State of one expat pass over a feed body."""

    def __init__(self, data: bytes, element: str, namespace: str | None):
        self.data = data
        self.element = element
        self.namespace = namespace or None
        self.scopes: list[dict] = [{}]
        self.pending: list[tuple[str | None, str | None]] = []
        self.open: list[list | None] = []
        self.by_ns: list[list] = []
        self.by_name: list[list] = []

    def ns_decl(self, prefix, uri):
        self.pending.append((prefix, uri))

    def start(self, name, _attrs):
        parts = name.split(_SEP)
        if len(parts) == 3:
            uri, local, prefix = parts
        elif len(parts) == 2:
            (uri, local), prefix = parts, None
        else:
            uri, local, prefix = None, parts[0], None
        qname = f"{prefix}:{local}" if prefix else local
        inherited = self.scopes[-1]
        own = {p: u for p, u in self.pending}
        self.pending = []
        scope = dict(inherited)
        scope.update(own)
        self.scopes.append(scope)
        rec = None
        ns_hit = self.namespace is not None and uri == self.namespace and local == self.element
        name_hit = qname == self.element
        if ns_hit or name_hit:
            rec = [self.parser.CurrentByteIndex, None, qname, inherited, set(own)]
            if ns_hit:
                self.by_ns.append(rec)
            if name_hit:
                self.by_name.append(rec)
        self.open.append(rec)

    def end(self, _name):
        self.scopes.pop()
        rec = self.open.pop()
        if rec is None:
            return
        start = rec[0]
        tag = _START_TAG.match(self.data, start)
        if tag is not None and tag.group(1) == b"/":
            rec[1] = tag.end()
        else:
            rec[1] = self.data.index(b">", self.parser.CurrentByteIndex) + 1

    def run(self):
        p = expat.ParserCreate("utf-8", _SEP)  # bodies are text already, whatever encoding they declare
        p.namespace_prefixes = True
        p.StartNamespaceDeclHandler = self.ns_decl
        p.StartElementHandler = self.start
        p.EndElementHandler = self.end
        self.parser = p
        try:
            p.Parse(self.data, True)
        finally:
            # The handlers refer to this object, which would keep the body until a rare full garbage collection.
            self.parser = None
        return self.by_ns if self.by_ns else self.by_name


_LEADING = re.compile(rb"(?:\xef\xbb\xbf)?[ \t\r\n]*")
_DOCTYPE = re.compile(rb"<!DOCTYPE[^\[>]*(?:\[[^\]]*\])?[^>]*>[ \t\r\n]*")


def prolog_start(data: bytes) -> int:
    """Where parsing starts: after a leading BOM and blank space, and after a DOCTYPE
    that comes before the XML declaration. A DOCTYPE is ignored, never fetched."""
    pos = _LEADING.match(data).end()
    doctype = _DOCTYPE.match(data, pos)
    if doctype is not None and data.startswith(b"<?xml", doctype.end()):
        pos = doctype.end()
    return pos


def _attr_escape(value: str) -> str:
    return value.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")


def _declarations(inherited: dict, own: set) -> str:
    """Namespace declarations in scope at an item that its own start tag does not make."""
    decls = []
    for prefix, uri in inherited.items():
        if prefix in own or not uri:
            continue
        attr = "xmlns" if prefix is None else f"xmlns:{prefix}"
        decls.append(f' {attr}="{_attr_escape(uri)}"')
    return "".join(decls)


def standalone(src: str, tag_len: int, decls: str) -> str:
    """The item with `decls` inserted after its tag name (`tag_len` characters of `<name`)."""
    return src[:tag_len] + decls + src[tag_len:]


def split_items(body: str, element: str, namespace: str | None):
    """Split one feed body into its item elements, in document order.

    Items are the elements named `element` in `namespace`, or, when that finds
    none or no namespace is given, the elements whose literal tag name is
    `element`. Returns (error, [(src, tag_len, decls), ...]): `src` is the
    exact source text of the item; inserting `decls` after its first
    `tag_len` characters makes it standalone (the namespace declarations in
    scope that it does not make itself).
    """
    if body is None:
        return "empty body", []
    whole = body.encode("utf-8")
    offset = prolog_start(whole)
    data = whole[offset:] if offset else whole
    split = _Split(data, element, namespace)
    try:
        found = split.run()
    except expat.ExpatError as exc:
        return f"malformed XML: {exc}", []
    found.sort(key=lambda r: r[0])
    items = []
    for start, end, qname, inherited, own in found:
        src = whole[offset + start: offset + end].decode("utf-8")
        items.append((src, 1 + len(qname), _declarations(inherited, own)))
    return None, items


SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("doc_pos", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("src", T.StringType()),
        T.StructField("tag_len", T.IntegerType()),
        T.StructField("ns_decls", T.StringType()),
    ]
)


#: The splitter passes its rows on after so many characters of item text.
SPLIT_CHARS = 4 << 20


def _split_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=SPLIT_SCHEMA.fieldNames())
    for c in ("n_items", "doc_pos", "pos", "tag_len"):
        frame[c] = frame[c].astype("Int32")
    return frame


def split_polls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: validate and split polls, one pass.

    Input columns: feed_id, poll_ts, landed_ts, status, body, has_publisher,
    item_element, item_namespace, reverse. Output rows follow SPLIT_SCHEMA:
    one row per item, with its document position `doc_pos` and processing
    position `pos` (reversed when the publisher asks for it). A rejected
    poll gives one row with `stage` and `error` (`publisher`: no typed
    publisher; `fetch`: non-2xx status; `parse`: null or malformed body); a
    valid poll without items one row with `n_items` = 0 and no item. Every
    row of a valid poll carries the poll's fingerprint: the MD5 of its items'
    source text concatenated in processing order, computed here while the
    items are at hand so that no shuffle of item text is needed. The text held
    at a time is bounded by SPLIT_CHARS and one poll, however many polls a batch has.
    """
    for pdf in batches:
        out, held = [], 0

        def emit(*values):
            out.append(values)

        for fid, ts, landed, status, body, has_pub, element, ns, reverse in zip(
            pdf["feed_id"], pdf["poll_ts"], pdf["landed_ts"], pdf["status"], pdf["body"],
            pdf["has_publisher"], pdf["item_element"], pdf["item_namespace"], pdf["reverse"],
        ):
            if has_pub is not True:
                emit(fid, ts, landed, "publisher", "feed has no publisher", None, None, None, None, None, None, None)
                continue
            if pd.isna(status) or not 200 <= int(status) < 300:
                code = "?" if pd.isna(status) else str(int(status))
                emit(fid, ts, landed, "fetch", f"fetch failed with status {code}", None, None, None, None, None, None, None)
                continue
            if not isinstance(element, str) or element == "":
                emit(fid, ts, landed, "parse", "publisher has no itemElement", None, None, None, None, None, None, None)
                continue
            err, items = split_items(body if isinstance(body, str) else None, element,
                                     ns if isinstance(ns, str) else None)
            if err is not None:
                emit(fid, ts, landed, "parse", err, None, None, None, None, None, None, None)
                continue
            n = len(items)
            order = range(n - 1, -1, -1) if reverse is True else range(n)
            digest = hashlib.md5()
            for i in order:
                digest.update(items[i][0].encode("utf-8"))
            fingerprint = digest.hexdigest()
            if n == 0:
                emit(fid, ts, landed, None, None, 0, fingerprint, None, None, None, None, None)
            for doc_pos, (src, tag_len, decls) in enumerate(items):
                pos = n - 1 - doc_pos if reverse is True else doc_pos
                emit(fid, ts, landed, None, None, n, fingerprint, doc_pos, pos, src, tag_len, decls)
                held += len(src)
            if held >= SPLIT_CHARS:
                yield _split_frame(out)
                out, held = [], 0
        yield _split_frame(out)


# ---------------------------------------------------------------------------
# Reading parsed documents.


def _q(uri: str | None, local: str) -> str:
    return f"{{{uri}}}{local}" if uri else local


def text_of(el) -> str | None:
    """Whole string value of an element (descendant text), None if no element."""
    if el is None:
        return None
    return "".join(el.itertext())


def first_text_node(el) -> str | None:
    """The element's first child text node, '' when it has none."""
    if el is None:
        return None
    if el.text:
        return el.text
    for child in el:
        if child.tail:
            return child.tail
    return ""


def _path(el, *steps):
    """First element reached by a chain of child steps; steps are (uri, local)."""
    for uri, local in steps:
        if el is None:
            return None
        el = el.find(_q(uri, local))
    return el


def _parse(xml: str):
    if xml is None:
        raise ValueError("no document")
    data = xml.encode("utf-8")
    parser = ET.XMLParser(encoding="utf-8")
    parser.feed(data[prolog_start(data):])
    return parser.close()


def _first_entry(root):
    if root.tag == _q(ATOM, "entry"):
        return root
    return next(root.iter(_q(ATOM, "entry")), None)


def _subjects(root) -> list[str]:
    """@Value of every AP Subject classification under an Atom entry, in order."""
    out = []
    entries = [root] if root.tag == _q(ATOM, "entry") else []
    entries += [e for e in root.iter(_q(ATOM, "entry")) if e is not root]
    for entry in entries:
        for meta in entry.findall(_q(APCM, "ContentMetadata")):
            for sc in meta.findall(_q(APCM, "SubjectClassification")):
                if sc.get("Authority") == "AP Subject":
                    out.append(sc.get("Value", ""))
    return out


def _first_link(entry, attr: str, value: str):
    if entry is None:
        return None
    for link in entry.findall(_q(ATOM, "link")):
        if link.get(attr) == value and link.get("href") is not None:
            return link.get("href")
    return None


def _nitf(root):
    """The NITF element of a document: the root, or content/nitf of an Atom entry."""
    if root.tag == "nitf":
        return root
    if root.tag == _q(ATOM, "entry"):
        return _path(root, (ATOM, "content"), (None, "nitf"))
    return None


_STR = T.StringType()
_ARR = T.ArrayType(T.StringType())

DOC_SCHEMA = T.StructType(
    [
        T.StructField("error", _STR),
        T.StructField("root", _STR),
        T.StructField("atom_id", _STR),
        T.StructField("atom_title", _STR),
        T.StructField("atom_content", _STR),
        T.StructField("atom_updated", _STR),
        T.StructField("enclosure", _STR),
        T.StructField("article_link", _STR),
        T.StructField("subjects", _ARR),
        T.StructField("mgmt_id", _STR),
        T.StructField("mgmt_seq", _STR),
        T.StructField("any_seq", _STR),
        T.StructField("nitf_norm", _STR),
        T.StructField("nitf_hl1", _STR),
        T.StructField("guid", _STR),
        T.StructField("title", _STR),
        T.StructField("cid", _STR),
        T.StructField("headline", _STR),
        T.StructField("heading", _STR),
        T.StructField("article_uid", _STR),
    ]
)


def doc_fields(xml: str) -> dict:
    """Identity fields of one item or story document, raw (not normalized).

    Atom fields follow the first Atom `entry` (the root or a descendant);
    NITF fields the document's NITF element; the rest are first children of
    the root, in no namespace. Missing nodes are None.
    """
    rec = dict.fromkeys(DOC_SCHEMA.fieldNames())
    try:
        root = _parse(xml)
    except (ET.ParseError, ValueError) as exc:
        rec["error"] = f"malformed XML: {exc}"
        return rec
    rec["root"] = root.tag
    entry = _first_entry(root)
    if entry is not None:
        rec["atom_id"] = text_of(entry.find(_q(ATOM, "id")))
        rec["atom_title"] = text_of(entry.find(_q(ATOM, "title")))
        rec["atom_content"] = text_of(entry.find(_q(ATOM, "content")))
        rec["atom_updated"] = text_of(entry.find(_q(ATOM, "updated")))
        rec["enclosure"] = _first_link(entry, "rel", "enclosure")
    rec["subjects"] = _subjects(root)
    if root.tag == _q(ATOM, "entry"):
        rec["article_link"] = _first_link(root, "title", "AP Article")
        nm = root.find(_q(APNM, "NewsManagement"))
        rec["mgmt_id"] = text_of(_path(nm, (APNM, "ManagementId")))
        rec["mgmt_seq"] = text_of(_path(nm, (APNM, "ManagementSequenceNumber")))
    rec["any_seq"] = text_of(next(root.iter(_q(APNM, "ManagementSequenceNumber")), None))
    nitf = _nitf(root)
    if nitf is not None:
        date = _path(nitf, (None, "head"), (None, "docdata"), (None, "date.issue"))
        rec["nitf_norm"] = date.get("norm") if date is not None else None
        rec["nitf_hl1"] = text_of(
            _path(nitf, (None, "body"), (None, "body.head"), (None, "hedline"), (None, "hl1"))
        )
    rec["guid"] = text_of(root.find("guid"))
    rec["title"] = text_of(root.find("title"))
    rec["cid"] = text_of(root.find("cId"))
    rec["headline"] = text_of(root.find("headline"))
    if root.tag == "article":
        rec["heading"] = text_of(root.find("heading"))
        rec["article_uid"] = text_of(root.find("article_uid"))
    return rec


PHOTO_SCHEMA = T.StructType(
    [
        T.StructField("mime_type", _STR),
        T.StructField("source", _STR),
        T.StructField("guid", _STR),
        T.StructField("name", _STR),
        T.StructField("captions", _ARR),
        T.StructField("credit", _STR),
    ]
)

ARTICLE_IMAGE_SCHEMA = T.StructType(
    [
        T.StructField("imagepath", _STR),
        T.StructField("caption", _STR),
        T.StructField("asset_uid", _STR),
    ]
)

POST_SCHEMA = T.StructType(
    [
        T.StructField("error", _STR),
        T.StructField("norm", _STR),
        T.StructField("hl1", _STR),
        T.StructField("byline", _STR),
        T.StructField("distributor", _STR),
        T.StructField("paragraphs", _ARR),
        T.StructField("block_hl2", _ARR),
        T.StructField("has_hl2", T.BooleanType()),
        T.StructField("photos", T.ArrayType(PHOTO_SCHEMA)),
        T.StructField("description", _STR),
        T.StructField("first_pub", _STR),
        T.StructField("created", _STR),
        T.StructField("body", _STR),
        T.StructField("abstract", _STR),
        T.StructField("startdate", _STR),
        T.StructField("siteid", _STR),
        T.StructField("summary", _STR),
        T.StructField("images", T.ArrayType(ARTICLE_IMAGE_SCHEMA)),
    ]
)


def _metadata_value(media, name: str):
    for meta in media.findall("media-metadata"):
        if meta.get("name") == name and meta.get("value") is not None:
            return meta.get("value")
    return None


def nitf_post_parts(nitf, rec: dict) -> None:
    head = _path(nitf, (None, "head"), (None, "docdata"), (None, "date.issue"))
    rec["norm"] = head.get("norm") if head is not None else None
    body_head = _path(nitf, (None, "body"), (None, "body.head"))
    rec["hl1"] = text_of(_path(body_head, (None, "hedline"), (None, "hl1")))
    rec["byline"] = first_text_node(_path(body_head, (None, "byline")))
    rec["distributor"] = first_text_node(_path(body_head, (None, "distributor")))
    content = _path(nitf, (None, "body"), (None, "body.content"))
    blocks = [] if content is None else [b for b in content.findall("block") if b.get("id") == "Main"]
    rec["paragraphs"] = [text_of(p) for b in blocks for p in b.findall("p")]
    rec["has_hl2"] = any(b.find("hl2") is not None for b in blocks)
    rec["block_hl2"] = [text_of(b.find("hl2")) or "" for b in blocks]
    photos = []
    if content is not None:
        for media in content.findall("media"):
            if media.get("media-type") != "Photo":
                continue
            ref = next((r for r in media.findall("media-reference") if r.get("name") == "AP Photo"), None)
            caption = media.find("media-caption")
            photos.append(
                {
                    "mime_type": ref.get("mime-type") if ref is not None else None,
                    "source": ref.get("source") if ref is not None else None,
                    "guid": _metadata_value(media, "managementId"),
                    "name": _metadata_value(media, "OriginalFileName"),
                    "captions": [] if caption is None else [text_of(p) for p in caption.findall("p")],
                    "credit": text_of(media.find("media-producer")),
                }
            )
    rec["photos"] = photos


def post_fields(xml: str) -> dict:
    """Raw post fields of one story document (NITF, RSS, generic or article)."""
    rec = dict.fromkeys(POST_SCHEMA.fieldNames())
    try:
        root = _parse(xml)
    except (ET.ParseError, ValueError) as exc:
        rec["error"] = f"malformed XML: {exc}"
        return rec
    nitf = _nitf(root)
    if nitf is not None:
        nitf_post_parts(nitf, rec)
    rec["description"] = text_of(root.find("description"))
    rec["first_pub"] = text_of(root.find("firstPubDateISO8601"))
    rec["created"] = text_of(root.find("createDateISO8601"))
    rec["body"] = text_of(root.find("body")) if root.tag != "nitf" else None
    rec["abstract"] = text_of(root.find("abstract"))
    if root.tag == "article":
        rec["byline"] = text_of(root.find("byline"))
        rec["startdate"] = text_of(root.find("startdate"))
        rec["siteid"] = text_of(root.find("siteid"))
        rec["summary"] = text_of(root.find("summary"))
        images = root.find("images")
        rec["images"] = [
            {
                "imagepath": text_of(img.find("imagepath")),
                "caption": text_of(img.find("caption")),
                "asset_uid": text_of(img.find("asset_uid")),
            }
            for img in ([] if images is None else images.findall("image"))
        ]
    return rec


def records_frame(records: list[dict], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame.from_records(records, columns=schema.fieldNames())


def _read_docs(xml: pd.Series) -> pd.DataFrame:
    return records_frame([doc_fields(x) for x in xml], DOC_SCHEMA)


def _read_posts(xml: pd.Series) -> pd.DataFrame:
    return records_frame([post_fields(x) for x in xml], POST_SCHEMA)


def _udf(fn, schema):
    """An Arrow-batched reader, marked non-deterministic so the optimizer never
    copies it into a pushed-down filter and evaluates it twice."""
    from pyspark.sql.functions import pandas_udf

    return pandas_udf(fn, schema).asNondeterministic()


def read_doc(xml_col):
    """Column of DOC_SCHEMA structs read from a column of XML documents."""
    return _udf(_read_docs, DOC_SCHEMA)(xml_col)


def read_post(xml_col):
    """Column of POST_SCHEMA structs read from a column of XML documents."""
    return _udf(_read_posts, POST_SCHEMA)(xml_col)
