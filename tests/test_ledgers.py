"""Ledgers, deliveries and the configuration audit on small hand-made tables (all values made up)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from feedweave.functions import xml as X
from feedweave.functions.text import ascii_entities
from feedweave.plans import reports
from feedweave.sources import fetch
from feedweave.sources.transport import Response, Transport

KEY = "delivered:WordPress:site:SRC:content:x:1"


class Counting(Transport):
    """Writes a file for each request that it gets."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, method, url, body, credential_ref, row):
        import uuid

        open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
        return Response(201, body, url)


def test_uploads_to_one_endpoint_are_sent_once_each(spark, tmp_path):
    reqs = spark.createDataFrame(
        [(KEY, "upload_media", "POST", "https://s.example/media/", b, None) for b in ("a", "b")],
        "delivered_key string, step string, method string, endpoint string, body string, credential_ref string")
    responses = fetch.deliver(reqs, Counting(str(tmp_path)))
    assert sorted(r.result for r in responses.collect()) == ["a", "b"] and responses.count() == 2
    assert len(list(tmp_path.iterdir())) == 2


def test_literal_escapes_in_values_stay_valid_json(spark):
    value = 'it\\u2019s "é" \\ end'
    df = spark.createDataFrame([(value,)], "title string")
    body = df.select(ascii_entities(F.to_json(F.struct("title")), in_json=True)).first()[0]
    assert json.loads(body) == {"title": 'it\'s "&#233;" \\ end'}


def test_declared_encodings_do_not_matter(spark):
    docs = [(f'<?xml version="1.0" encoding="{e}"?><item><title>é</title></item>',) for e in ("UTF-8", "ISO-8859-1", "UTF-16")]
    df = spark.createDataFrame(docs, "xml string").select(X.read_doc("xml").alias("doc"))
    assert len({str(r.doc) for r in df.collect()}) == 1 and "é" in str(df.first().doc)


def test_registry_audit(spark, tmp_path):
    good = {"pubid": "1", "feedType": "AP", "phaseType": "singlephase", "itemElement": "entry", "updateCheckType": "sequence"}
    rows = [
        ("publishers:a", good), ("publishers:b:c", good | {"feedType": "RSS", "pubid": "x", "itemElement": ""}),
        ("subscribers:s:a", {"type": "wordPress", "accessType": "basic", "catid": "3"}),
        ("subscribers:s:zz", {"type": "Drupal", "catid": "n/a"}), ("subscribers:a", {}),
        ("taxonomy:WordPress:s:AP:tag:Sport", {"id": "4.0"}), ("lock:x", {}),
    ]
    spark.createDataFrame(rows, "key string, fields map<string,string>").write.parquet(str(tmp_path / "registry.parquet"))
    assert {tuple(r) for r in reports.registry_audit(spark, str(tmp_path)).collect()} == {
        ("publishers:b:c", "pubid", "x"), ("publishers:b:c", "item_element", ""),
        ("publishers:b:c", "update_check", "sequence"), ("publishers:b:c", "no_subscriber", None),
        ("subscribers:s:zz", "type", "Drupal"), ("subscribers:s:zz", "access_type", None),
        ("subscribers:s:zz", "category", "n/a"), ("subscribers:s:zz", "no_publisher", None),
        ("taxonomy:WordPress:s:AP:tag:Sport", "tag_id", "4.0"),
    }
