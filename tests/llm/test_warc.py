import base64
import glob
import hashlib

from tidemark.llm.warc import archive_contents, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, shard int, size int, held int"


def frame(spark, rows):
    return spark.createDataFrame([(i, u, h, 1, 2, 3) for i, u, h in rows], SCHEMA)


def want(rows, least=0):
    held = {}
    for i, _, html in rows:
        held[html or ""] = max(held.get(html or "", -1), -1 if i is None else i)
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = i is not None and i < held[html or ""] and len(data) >= least
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                    held[html or ""] if revisit else None))
    return sorted(out, key=str)


ROWS = [(i * 11 % 97, f"http://a.example/{i}", ["<p>é</p>\r\n\r\nx", "", None, f"page {i} " * (i * 5)][i % 4]) for i in range(97)] + [
    (None, None, "page"), (None, "a b\r\nX: y", ""), (5, "u", "same"), (5, "u", "same"), (5, "u", "other"), (4, "", "same"),
    (500, "u", "long\r\n" * 200_000)]


def test_every_record_comes_back(spark):
    assert sorted(map(tuple, archive_contents(frame(spark, ROWS), shard_bytes=4000).collect()), key=str) == want(ROWS)
    assert sorted(map(tuple, archive_contents(frame(spark, ROWS), least_bytes=5).collect()), key=str) == want(ROWS, 5)


def test_files_roll_by_size_and_repeat_exactly(spark, scratch):
    contents = []
    for n in (1, 5):
        folder = f"{scratch}/{n}"
        manifest = write_archives(frame(spark, ROWS).repartition(n), folder, file_bytes=2000, shard_bytes=10_000)
        assert manifest.count() > 3 and read_archives(manifest).count() == len(ROWS)
        files = sorted(glob.glob(folder.removeprefix("file:") + "/*"))
        assert len(files) == manifest.count() and all(f.endswith(".warc.gz") for f in files)
        contents.append([(f.rpartition("/")[2], open(f, "rb").read()) for f in files])
    assert contents[0] == contents[1]


def test_empty_table(spark):
    assert archive_contents(frame(spark, [])).collect() == []
