"""Round-trip tests for WARC export, normalisation and indexed reads. All pages are synthetic."""

import gzip
import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa

from demandloom.llm import warc
from demandloom.llm.warc_format import format_record
from tests.llm.texts import sort_rows, generate_text, make_df, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def expected_pages(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            canonical_id
            if len(payload) >= 1000 and page_id not in (None, canonical_id)
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, refers_to


def test_round_trip_stores_duplicate_with_highest_page_id_as_response(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40
    rows = [(n, f"https://example.com/{n}", "é" * 500) for n in range(30)]
    rows += [
        (30, None, "a" * 999),
        (31, "", "a" * 999),
        (32, "http://example.com/a b\r\nPage-ID: 1", None),
    ]
    rows += [
        (33, "x", ""),
        (34, "x", warc_like_html),
        (-1, "x", warc_like_html),
        (34, "x", warc_like_html),
        (None, "x", warc_like_html),
    ]
    rows += [(35, "x", generate_text(1, 400_000))]
    exported_df = warc.export_pages(
        pages(spark, rows), f"{tmp_path}/streams", pages_per_file=10
    )
    seekable_df = warc.normalise_archives(exported_df, f"file://{tmp_path}/seek able")
    results = warc.records_to_pages(
        warc.read_records(warc.read_index(seekable_df))
    ).collect()

    summary = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in results
    ]
    assert sort_rows(summary) == sort_rows(expected_pages(rows))
    assert {row.payload for row in results if row.payload is not None} == {
        (html or "").encode() for _, _, html in rows
    }
    assert "http://example.com/a%20b%0D%0APage-ID:%201" in {row.url for row in results}


def test_each_record_is_written_as_gzip_member_indexed_in_sidecar(spark, tmp_path):
    rng = random.Random(1)
    fields = {"WARC-Type": "resource", "X-Folded": "a\r\n b"}
    records = [format_record(fields, rng.randbytes(n * 900)) for n in range(9)]
    warc_bytes = b"".join(records)
    inputs = {
        "one/a.warc.gz": gzip.compress(warc_bytes),
        "two/a.warc.gz": gzip.compress(warc_bytes[:5000])
        + gzip.compress(warc_bytes[5000:]),
        "two/cut.warc.gz": gzip.compress(warc_bytes)[:-2000],
        "two/junk.warc.gz": gzip.compress(records[0] + b"no record"),
        "two/none.warc.gz": gzip.compress(b""),
    }
    for name, content in inputs.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    warc.normalise_archives(archives_df, f"{tmp_path}/out")
    rerun_df = warc.normalise_archives(
        archives_df.union(archives_df), f"{tmp_path}/out"
    )
    files = rerun_df.orderBy("path").collect()
    assert [(file.n_records, bool(file.damage)) for file in files] == [
        (9, 0),
        (9, 0),
        (8, 1),
        (1, 1),
        (0, 0),
    ]
    assert len(list((tmp_path / "out").iterdir())) == 2 * len(inputs)
    for file in files:
        content = Path(file.path).read_bytes()
        entries = map(
            json.loads, Path(file.path + warc.SIDECAR_SUFFIX).read_text().splitlines()
        )
        members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == content
        assert list(map(gzip.decompress, members)) == records[: file.n_records]

    last_record = warc.read_records(
        warc.read_index(rerun_df).orderBy("offset", ascending=False).limit(1)
    ).first()
    assert (
        len(last_record.payload),
        last_record.fields["x-folded"],
        last_record.http,
    ) == (7200, "a b", {})


def test_empty_input_produces_no_archives(spark, tmp_path):
    seekable_df = warc.normalise_archives(
        warc.export_pages(pages(spark, []), f"{tmp_path}/a"), f"{tmp_path}/b"
    )
    assert (
        warc.records_to_pages(warc.read_records(warc.read_index(seekable_df))).collect()
        == []
    )
