from __future__ import annotations

import base64
import hashlib
import zipfile

from pyarrow import fs

from verdant.llm.web_archives import RECORDS, _read_at, data_start, read_archives, write_archives, zip_members
from verdant.session import fresh_dir


def test_directory_of_stored_members(tmp_path):
    path = str(tmp_path / "a.zip")
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"note"
        archive.writestr("é.txt", b"first")
        archive.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"second")
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = zip_members(file)
        read = lambda name: _read_at(file, data_start(file, members[name]), members[name].size)
        assert (read("é.txt"), read("wide")) == (b"first", b"second")
        assert not members["packed"].is_stored


def test_directory_in_zip64_form(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = str(tmp_path / "a.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for i in range(3):
            archive.writestr(f"m{i}", b"data of a member " * (i + 1))
    assert b"PK\x06\x06" in open(path, "rb").read()
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = zip_members(file)
        for i in range(3):
            member = members[f"m{i}"]
            assert _read_at(file, data_start(file, member), member.size) == b"data of a member " * (i + 1)


def test_pages_survive(spark):
    rows = [
        (1, "http://a/", "same é"), (7, "http://b/ x\n", "same é"), (3, None, "same é"), (4, "u", None), (5, "u", ""),
        (6, "u", "x" * 300_000), (6, "u", "x" * 300_000), (None, "u", "no id"), (8, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    archives = write_archives(pages, fresh_dir(spark, "test"))
    found = read_archives(archives).collect()
    assert len(found) == len(rows)
    newest = {"same é": 7, "": 5}
    html = {page_id: text or "" for page_id, _, text in rows}
    for row in found:
        text = html[row.page_id]
        data = text.encode()
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if row.page_id == newest.get(text, row.page_id):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", newest[text], None)
    # Other readers accept the files too.
    path = archives.first().path
    with zipfile.ZipFile(path.removeprefix("file:")) as archive:
        assert archive.testzip() is None and RECORDS in archive.namelist()


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, fresh_dir(spark, "test"))).collect() == []
