import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from quarry.plans import contacts
from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.workbooks import tiny_workbook

CASES = [
    ("contact_phone_normalize", contacts.CONTACT_PHONE_NORMALIZE_SQL),
    ("contact_address_split", contacts.CONTACT_ADDRESS_SPLIT_SQL),
    ("contact_exact_duplicates", contacts.CONTACT_EXACT_DUPLICATES_SQL),
    ("contact_flag_audit", contacts.CONTACT_FLAG_AUDIT_SQL),
    ("contact_renumber", contacts.CONTACT_RENUMBER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, sql):
    assert_same_rows(getattr(contacts, name)(spark, tables), duck(tables), sql)


def test_cleanup_matches_reference_sql(spark, tables):
    raw = spark.read.parquet(f"{tables}/contact_list.parquet")
    assert_same_rows(contacts.clean_contacts(raw), duck(tables), contacts.CONTACT_LIST_CLEANUP_SQL,
                     columns=contacts.CLEAN_COLUMNS)


def test_renumber_is_gap_free_and_ordered(spark, tables):
    rows = contacts.contact_renumber(spark, tables).orderBy("row_index").collect()
    assert [r.row_index for r in rows] == list(range(len(rows)))
    assert [r.row_no for r in rows] == sorted(r.row_no for r in rows)


def test_phone_examples(spark):
    from quarry.functions.text import normalize_phone
    cases = {"(555) 010/2233": "555-010-2233", "15550102233": "155-501-02233", "55501": "555-01",
             "ab55501022": "5-550-1022", "+1 2935550194": "129-355-50194", "N/a": "", None: ""}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.n for r in df.select("p", normalize_phone("p").alias("n")).collect()}
    assert got == cases


def test_text_edge_cases(spark):
    from quarry.functions.text import (replace_substrings, split_to_columns, strip_characters)
    df = spark.createDataFrame([("/_Vale.", "Yes"), ("2O.Neil3", "No"), ("4Ng", "Nope"), (None, "yes")],
                               "n string, f string")
    out = df.select(strip_characters("n", "123./_").alias("n"),
                    replace_substrings("f", [("No", "N"), ("Yes", "Y")]).alias("f")).collect()
    assert [(r.n, r.f) for r in out] == [("Vale", "Y"), ("O.Neil", "N"), ("4Ng", "Npe"), (None, "yes")]
    a = spark.createDataFrame([("1 Elm",), ("1 Elm, OR, 97001, US",)], "a string")
    got = [tuple(r) for r in a.select(*split_to_columns("a", ",", 3)).collect()]
    assert got == [("1 Elm", None, None), ("1 Elm", " OR", " 97001, US")]


def test_workbook_reader(spark, tmp_path):
    import datetime as dt
    from quarry.sources.workbooks import read_workbooks
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(tiny_workbook(["id", "name", "day"], [[1, " x ", 42370], [2, None, None]], 2))
    (folder / "b.xlsx").write_bytes(tiny_workbook(["id", "name", "day"], [[3, "y", 42371]], 2))
    df = read_workbooks(spark, str(folder), "id bigint, name string, day date")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, " x ", dt.date(2016, 1, 1)), (2, None, None), (3, "y", dt.date(2016, 1, 2))]
    (folder / "c.xlsx").write_bytes(tiny_workbook(["id", "label", "day"], [[4, "z", 1]]))
    with pytest.raises(Exception, match="header"):
        read_workbooks(spark, str(folder), "id bigint, name string, day date").collect()


def test_flag_counts_keep_every_spelling(spark):
    rows = [("Y", "No"), ("Yes", None), ("Y", ""), ("Y ", None)]
    got = contacts.flag_counts(spark.createDataFrame(rows, "paying_customer string, do_not_contact string"))
    assert {tuple(r) for r in got.collect()} == {
        ("paying_customer", "Y", 2), ("paying_customer", "Yes", 1), ("paying_customer", "Y ", 1),
        ("do_not_contact", "No", 1), ("do_not_contact", "", 1), ("do_not_contact", None, 2)}


def test_workbook_values_survive(spark, tmp_path):
    from quarry.sources.workbooks import read_workbooks
    (tmp_path / "a.xlsx").write_bytes(tiny_workbook(
        ["id", "name"], [[9007199254740993, "one_x000D_\ntwo"], [-2, "_x005F_x000D_"]]))
    got = read_workbooks(spark, str(tmp_path), "id bigint, name string").collect()
    assert {tuple(r) for r in got} == {(9007199254740993, "one\r\ntwo"), (-2, "_x000D_")}
    (tmp_path / "b.xlsx").write_bytes(tiny_workbook(["id", "name"], [[1, "a", "beyond the header"]]))
    with pytest.raises(Exception, match="beyond column name"):
        read_workbooks(spark, str(tmp_path), "id bigint, name string").collect()


def test_large_numbers_survive_beside_empty_cells(spark, tmp_path):
    from quarry.sources.workbooks import read_workbooks
    (tmp_path / "a.xlsx").write_bytes(tiny_workbook(["id", "seen", "name"], [[9007199254740993, 42370.5, None], [None, None, 7], [None, 1, "x"]], 1))
    got = read_workbooks(spark, str(tmp_path), "id bigint, seen timestamp, name string").selectExpr(
        "id", "date_format(seen, 'yyyy-MM-dd HH:mm')", "name").collect()
    assert [tuple(r) for r in got] == [(9007199254740993, "2016-01-01 12:00", None), (None, None, "7"), (None, "1899-12-31 00:00", "x")]


def test_plain_rows_read_like_parsed_ones(spark, tmp_path, monkeypatch):
    """Made-up sheets: blocks of plain rows need no cell-by-cell parsing, and other rows between them give the same values."""
    from quarry.sources import workbooks
    schema, header = StructType.fromDDL("id bigint, name string, day date, price double"), ["id", "name", "day", "price"]
    plain = [[k, f"name {k % 7}" if k % 5 else None, 42370 + k % 300, k / 4 if k % 3 else None] for k in range(1, 2_001)]
    odd = [[9007199254740993, "a &amp; b", 42370, 1], [7.0, "_x000D_", None, 2], [None, None, None, None], [8, 12, 42370.5, "3"]]
    monkeypatch.setattr(workbooks, "BLOCK_BYTES", 20_000)

    def read(rows):
        content = tiny_workbook(header, rows, 2)
        files = iter([pa.record_batch({"path": ["made-up.xlsx"], "content": [content]})])
        return pa.Table.from_batches(workbooks._decoder(schema, schema, None, 10_000, "UTC")(files)).to_pylist()

    mixed = read(plain[:900] + odd + plain[900:])
    with monkeypatch.context() as patched:
        patched.setattr(workbooks, "_plain_columns", lambda *parts: None)
        assert mixed == read(plain[:900] + odd + plain[900:]) and len(mixed) == 2_003
        expected = read(plain)
    parsed = []
    original = workbooks._parsed_rows
    monkeypatch.setattr(workbooks, "_parsed_rows", lambda *parts: (parsed.append(row) or row for row in original(*parts)))
    assert read(plain) == expected and parsed == [header]
