import base64
import hashlib
import os
import random

from wayfarer.llm.warc import read_archives, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def made_up_pages():
    r = random.Random(2)
    texts = ["<p>é\r\n\r\n</p>", "", None, "x" * 300_000] + [f"<p>{i} {r.random()}</p>" * r.choice([1, 50]) for i in range(80)]
    rows = [(i * 7 - 50, f"http://a.example/é {i}\n", r.choice(texts)) for i in range(300)]
    return rows + [(None, None, texts[0]), (5000, None, "only"), (5000, "u", "only"), (5001, "u", None)]


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame([(*x, "n") for x in rows], "page_id long, url string, html string, shard string")
    manifest = write_archives(pages, f"file://{tmp_path}/a", "2024-01-01T00:00:00Z", shard_bytes=200_000, file_bytes=2_000)
    got = read_archives(spark, f"file://{tmp_path}/a").collect()
    largest = {}
    for i, _, t in rows:
        largest[t or ""] = max(largest.get(t or "", -99), -99 if i is None else i)
    want = [(i, len((t or "").encode()), digest(t), *(("response", None) if i in (None, largest[t or ""]) else ("revisit", largest[t or ""]))) for i, _, t in rows]
    assert sorted(map(str, want)) == sorted(str((x.page_id, x.payload_bytes, x.payload_digest, x.record_type, x.refers_to)) for x in got)
    assert all(digest(bytes(x.payload).decode()) == x.payload_digest for x in got if x.record_type == "response")
    files = {f for f in os.listdir(tmp_path / "a") if f.endswith(".gz")}
    assert len(files) > 3 and files == {x.name for x in manifest.collect()} and not [f for f in os.listdir(tmp_path / "a") if f.endswith(".tmp")]

    write_archives(pages.repartition(7), f"file://{tmp_path}/b", "2024-01-01T00:00:00Z", shard_bytes=200_000, file_bytes=2_000)
    assert all((tmp_path / "a" / f).read_bytes() == (tmp_path / "b" / f).read_bytes() for f in files)


def test_small_payloads_are_all_stored_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a", "2024-01-01T00:00:00Z", revisit_bytes=4)
    assert sorted((x.page_id, x.refers_to) for x in read_archives(spark, f"{tmp_path}/a").select("page_id", "refers_to").collect()) == [(1, None), (2, None), (3, 4), (4, None)]
    write_archives(pages.limit(0), f"{tmp_path}/b", "2024-01-01T00:00:00Z")
    assert read_archives(spark, f"{tmp_path}/b").collect() == []
