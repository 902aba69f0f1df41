"""WARC archives: an exact round trip, deterministic files and repeated payloads."""

import gzip
import hashlib
import random
from pathlib import Path

from stagegate.llm import warc

PAGES = "page_id bigint, url string, html string, length string"


def some_pages():
    """Pages made up for the test; some payloads repeat, one is very long."""
    long, short = "<p>é\r\n\r\nWARC/1.1</p>" * 60, "same"
    html = [long, short, None, "", long, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, short, "z" * 3_000_000, long]
    pages = [(i * 7, f"http://h/{i}", h, "clash") for i, h in enumerate(html)]
    return pages + [(None, None, long, "clash"), (None, "http://h/n", "alone" * 300, "clash")]


def test_round_trip(spark, scratch):
    pages = some_pages()
    manifest = warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(5), scratch, file_bytes=2000, shard_bytes=4000)
    got = {(r["page_id"], r["url"]): r for r in warc.read_archives(manifest, scratch).collect()}
    assert len(got) == len(pages)
    for page_id, url, html, _ in pages:
        row, data = got[page_id, url], (html or "").encode()
        last = max((p for p, _, h, _ in pages if h == html and p is not None), default=page_id)
        revisit = len(data) >= 1000 and last != page_id
        assert row["intact"] and row["payload_bytes"] == len(data)
        assert row["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", last) if revisit else ("response", None))


def test_same_pages_give_same_files(spark, tmp_path):
    def files(name, parts):
        pages = spark.createDataFrame(some_pages(), PAGES).repartition(parts)
        manifest = warc.write_archives(pages, str(tmp_path / name), file_bytes=2000, shard_bytes=4000).collect()
        found = {p.name: p.read_bytes() for p in (tmp_path / name).iterdir() if not p.name.endswith(".crc")}
        assert set(found) == {r["name"] for r in manifest} and len(found) > 3
        assert all(hashlib.sha256(found[r["name"]]).hexdigest() == r["sha256"] for r in manifest)
        assert gzip.decompress(found[min(found)]).startswith(b"WARC/1.1\r\nWARC-Type: ")
        return found

    assert files("one", 2) == files("two", 7)


def test_no_pages(spark, scratch):
    manifest = warc.write_archives(spark.createDataFrame([], PAGES), scratch)
    assert warc.read_archives(manifest, scratch).count() == 0
    assert list(Path(scratch).iterdir()) == []


def test_compressed_size_ends_files(spark, scratch):
    rng = random.Random(5)
    pages = [(i, None, rng.randbytes(500_000).hex(), "") for i in range(24)]
    files = sorted(warc.write_archives(spark.createDataFrame(pages, PAGES), scratch).collect(), key=lambda r: r["name"])
    assert len(files) > 2 and sum(r["records"] for r in files) == len(pages)
    assert all(warc.FILE_BYTES <= r["bytes"] < warc.FILE_BYTES + 1_000_000 for r in files[:-1])


def test_shards_are_even_however_ids_are_spread(spark, scratch):
    """One far id, and an id and a missing id that many pages share."""
    ids = [*range(100), *[50] * 100, *[None] * 100, 10 ** 15]
    pages = [(p, f"http://h/{i}", f"{i:04d}" * 100, "") for i, p in enumerate(ids)]
    manifest = warc.write_archives(spark.createDataFrame(pages, PAGES), scratch, shard_bytes=8000)
    assert sorted(r["records"] for r in manifest.collect()) == [1] + [20] * 15
    assert warc.read_archives(manifest, scratch).where("intact").count() == len(pages)


def test_folders_of_other_schemes():
    """Addresses that Spark accepts, where no connection is needed to tell."""
    assert warc.storage("dbfs:/archives/a")[1] == "/dbfs/archives/a"
    assert warc.storage("/archives/a")[1] == "/archives/a"
