"""Listing and reading CSV files; all file contents are made up for the tests."""

from __future__ import annotations

import pytest

from feedrail.sources.store import list_files, read_headers, scan_csv


@pytest.fixture
def store(tmp_path):
    """A store whose feed has all its files below one directory."""
    root = tmp_path / "version=2/format=csv/table=f/marketplace=us"

    def put(name: str, data: bytes):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)

    put("week=1/plain.csv", b"a,b,c\n1,x,\n2,\"y, \"\"z\"\"\",3\n")
    put("week=1/turned.csv", b"\xef\xbb\xbfc,b,a\r\n,x,1\r\n3,\"y, \"\"z\"\"\",2\r\n")
    put("week=2/deep/er/quoted.csv", b'\xef\xbb\xbf"a","b","c"\n"1"," two\r\nlines ","\\N"\n\n"2","\xc3\xa9"\n"3","","",more\n')
    put("week=2/only header.csv", b"a,b,c\n")
    put("week=2/repeated 100%25+.csv", b"a,a,b\n1,2,3\n")
    put("empty.csv", b"")
    put("week=2/other.CSV", b"a\n1\n")
    put("week=2/long.csv", b"a,b,c\n" + b"".join(b"%d,%s,\n" % (i, b"v" * (200_000 if i == 1 else 1)) for i in range(1, 25_001)))
    return str(tmp_path)


def test_files_are_listed_at_any_depth(spark, store):
    rows = list_files(spark, store, "f").orderBy("ord").collect()
    names = [r.rel_path.split("marketplace=us/")[1] for r in rows]
    assert names == sorted(names) and len(names) == 7 and "week=2/deep/er/quoted.csv" in names
    assert [r.ord for r in rows] == list(range(1, 8)) and rows[0].file_name == "empty.csv"
    assert list_files(spark, store, "missing").count() == 0


def test_lines_are_bound_by_name_and_numbered(spark, store):
    heads = read_headers(list_files(spark, store, "f", ranked=False), store).cache()
    names = {r.rel_path.split("/")[-1]: (r.columns, r.error) for r in heads.collect()}
    assert names["quoted.csv"] == (["a", "b", "c"], None) and names["empty.csv"] == (None, "empty file")
    lines: dict = {}
    for r in scan_csv(spark, store, heads, ["a", "b", "c"]).orderBy("rel_path", "line_no").collect():
        lines.setdefault(r.rel_path.split("/")[-1], []).append(tuple(r)[1:])
    assert lines["plain.csv"] == lines["turned.csv"] == [(1, "1", "x", ""), (2, "2", 'y, "z"', "3")]
    assert lines["quoted.csv"] == [(1, "1", " two\r\nlines ", "\\N"), (2, "2", "é", ""), (3, "3", "", "")]
    assert lines["repeated 100%25+.csv"] == [(1, "1", "3", None)]
    assert [(n, int(a)) for n, a, *_ in lines["long.csv"]] == [(i, i) for i in range(1, 25_001)]
    assert set(lines) == {"plain.csv", "turned.csv", "quoted.csv", "repeated 100%25+.csv", "long.csv"}
