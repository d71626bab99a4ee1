"""WARC round trips and corrupt record reporting. All corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from matchlake.llm import queries, sql
from matchlake.llm.warc import read_archives, write_archives
from matchlake.llm.warc_records import format_record, read_records
from tests.llm.support import assert_agrees_with_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, rows, settings


def sha1(payload: bytes) -> bytes:
    return hashlib.sha1(payload).digest()


def make_response_record(page_id: int, payload: bytes) -> bytes:
    return format_record(
        page_id, "http://a.test/", payload, sha1(payload), None, "2020-01-01T00:00:00Z"
    )


def read_record_errors(*members: bytes) -> list[str | None]:
    return [
        record.get("problem") for record in read_records(io.BytesIO(b"".join(members)))
    ]


def test_payloads_round_trip_exactly(spark, tmp_path):
    texts = [
        "",
        "é😀\x00",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        random.Random(0).randbytes(10**6).hex(),
    ]
    pages = [
        (page_id, f"http://a.test/{page_id}", text)
        for page_id, text in enumerate(texts, -1)
    ]
    archive_dir = str(tmp_path / "with space 100%")
    assert write_archives(table(spark, "pages", pages), archive_dir) == len(pages)
    expected = [
        (
            page_id,
            url,
            text.encode(),
            len(text.encode()),
            base64.b32encode(sha1(text.encode())).decode(),
        )
        for page_id, url, text in pages
    ]
    valid_df = read_archives(spark, archive_dir).filter("problem IS NULL")
    assert (
        sorted(
            rows(
                valid_df, "page_id", "url", "payload", "payload_bytes", "payload_digest"
            )
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", pages), archive_dir)


def test_archived_pages_matches_brute_force_on_viewfs(spark, tmp_path):
    rng = random.Random(1)
    pages = [
        (page_id, None, rng.choice([None, "", "a", "é", str(page_id)]))
        for page_id in range(-5, 40)
    ]
    table(spark, "pages", pages).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(key for key, _, other in pages if (other or "") == (html or ""))
        type_and_ref = ("response", None) if page_id == max_id else ("revisit", max_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(sha1(payload)).decode(),
                *type_and_ref,
            )
        )
    with settings(spark, {"fs.viewfs.mounttable.crawl.link./all": tmp_path.as_uri()}):
        records = queries.archived_pages(
            spark, str(tmp_path), "viewfs://crawl/all/archives"
        )
        assert_same_rows(rows(records.drop("url", "problem")), expected)


def test_duplicates_become_revisits_of_max_page_id_with_edge_case_rows(
    spark, tmp_path, as_if_large
):
    duplicates = [
        (page_id, "http://a.test/", "same") for page_id in [*range(8), 7, None]
    ]
    empty_pages = [(10, None, None), (11, "http://a.test/ \r\nWARC-Type: x", "")]
    pages = with_conflicting_columns(
        table(spark, "pages", duplicates + empty_pages), "digest", "payload", "original"
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=1)
    records = read_archives(spark, str(tmp_path))
    revisits = [(page_id, "revisit", 7, 4) for page_id in [*range(7), None]]
    responses = [(7, "response", None, 4)] * 2 + [
        (10, "response", None, 0),
        (11, "response", None, 0),
    ]
    assert_same_rows(
        rows(records, "page_id", "record_type", "refers_to", "payload_bytes"),
        revisits + responses,
    )
    by_id = {record.page_id: record for record in records.collect()}
    assert (by_id[0].refers_to_record, by_id[0].payload_digest) == (
        by_id[7].record_id,
        by_id[7].payload_digest,
    )
    assert (by_id[10].url, by_id[11].url) == (
        None,
        "http://a.test/%20%0D%0AWARC-Type:%20x",
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(table(spark, "pages", []), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("read_bytes", [3, 7, 2**16])
def test_each_record_is_a_gzip_member_at_its_offset(monkeypatch, read_bytes):
    monkeypatch.setattr("matchlake.llm.warc_records._READ_BYTES", read_bytes)
    first = make_response_record(1, b"one")
    second = make_response_record(2, b"two")
    records = list(read_records(io.BytesIO(first + b"junk" + second)))
    assert [(record["offset"], record.get("payload")) for record in records] == [
        (0, b"one"),
        (len(first), None),
        (len(first) + 4, b"two"),
    ]
    assert gzip.decompress(first).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_corrupt_record_does_not_affect_adjacent_records():
    valid = make_response_record(1, b"payload")
    decompressed = gzip.decompress(valid)
    altered = decompressed.replace(b"payload", b"PAYLOAD")
    corrupt_members = {
        "damaged_gzip": valid[:-6] + b"\xff" * 6,
        "not_warc": gzip.compress(b"hello"),
        "wrong_length": gzip.compress(decompressed.replace(b"payload", b"pay")),
        "wrong_block_digest": gzip.compress(altered),
        "wrong_payload_digest": gzip.compress(
            altered.replace(b"WARC-Block-Digest", b"Other")
        ),
    }
    for error, member in corrupt_members.items():
        assert read_record_errors(valid, member, valid) == [None, error, None]
    assert (
        read_record_errors(valid, valid[:-20]) == [None, "damaged_gzip"]
        and read_record_errors() == []
    )


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"notes").hexdigest()
    text = f"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nWARC-Block-Digest: sha256:{digest}\r\nCONTENT-LENGTH:5"
    text += "\r\n\r\nnotes\r\n\r\n"
    (record,) = read_records(io.BytesIO(gzip.compress(text.encode())))
    assert (record["record_type"], record["payload"], record["page_id"]) == (
        "warcinfo",
        b"notes",
        None,
    )


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_agrees_with_sql(
        queries.archived_pages(spark, sample_dir), sql.ARCHIVE_RECORD_TYPES, sample_dir
    )
