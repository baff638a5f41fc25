import csv
from html.parser import HTMLParser

import pandas as pd
import pyarrow.parquet as pq

from quarry.plans import web_tables as web
from quarry.sources.html import ROWS_AT_ONCE, element_texts, first_table_rows, parse_html, table_rows
from tests.conftest import tables_dir

# Made-up page: a decoy table in a script, two real tables, entities, a short row.
PAGE = """<html><head><script>var t = "<table><tr><td>x</td></tr></table>";</script></head>
<body><h1> Title &amp; more </h1><ul><li>one<li>two</ul>
<table><tr><th> A </th><th>B</th></tr>
<tr><td> <b>A</b> &amp; B </td><td>2<sup>[1]</sup>
</td></tr><tr><td>short</td></tr></table>
<table><tr><th>Other</th></tr><tr><td>z</td></tr></table></body></html>"""


def test_first_table_literal():
    headers, rows = first_table_rows(PAGE)
    assert headers == ["A", "B"]
    assert rows == [["A & B", "2[1]"], ["short"]]
    assert first_table_rows("<p>no table <script><table></table></script></p>") is None


def test_element_text_literal():
    got = element_texts(PAGE, frozenset({"li", "h1"}))
    assert got == [("h1", "Title & more"), ("li", "onetwo"), ("li", "two")]


def _expected_rows(tables):
    pages = pq.read_table(f"{tables}/fetched_pages.parquet").to_pandas()
    pages = pages[(pages.http_status == 200) & pages.html.notna()]
    out = []
    for pid, html in zip(pages.page_id, pages.html):
        found = first_table_rows(html)
        if found:
            h, rows = found
            out += [(pid, i, tuple(h), tuple(c), len(c) != len(h)) for i, c in enumerate(rows, 1)]
    return sorted(out)


def test_table_export_matches_plain_python(spark, tables):
    got = sorted((r.page_id, r.row_no, tuple(r.headers), tuple(r.cells), r.ragged)
                 for r in web.web_table_export(spark, tables).collect())
    assert got == _expected_rows(tables)


def test_csv_round_trip(spark, tables):
    back = sorted((r.page_id, r.row_no, tuple(r.cells))
                  for r in web.web_table_csv_roundtrip(spark, tables).collect())
    want = sorted((p, n, c) for p, n, _, c, ragged in _expected_rows(tables) if not ragged)
    assert back == want


def test_csv_export_keeps_each_page_s_header_line_and_text(spark, tmp_path):
    # Made-up tables: repeated, clashing, quoted and empty headers; cells with commas, quotes, padding and line breaks.
    pages = [(1, ["a", "b", "c", "d", "e"], [' lead, "quoted" ', "50%", "", "two\nlines", "trail "]),
             (2, ["a", "a", "a_2"], ["1", "2", "3"]), (3, ["a", "a", "a_2"], ["x\r\ny", "`", "\\"]),
             (4, ["`tick`", 'say "hi"', ""], ["", "", ""]), (5, [""], [""]), (6, [], []), (7, ["page_id"], ["7"])]
    rows = spark.createDataFrame(
        [(page, n, headers, cells, False) for page, headers, cells in pages for n in (1, 2)] + [(8, 1, ["a"], ["1", "2"], True)],
        "page_id long, row_no int, headers array<string>, cells array<string>, ragged boolean")
    web.export_table_csv(rows, str(tmp_path), rows_per_file=2)
    back = sorted((r.page_id, r.row_no, r.cells) for r in web.read_table_csv(spark, str(tmp_path)).collect())
    assert back == [(page, n, cells) for page, _, cells in pages for n in (1, 2)]
    files = [list(csv.reader(path.open(newline=""))) for path in tmp_path.glob("csv/*/*/part-*")]
    headers = {tuple(headers) for _, headers, _ in pages}
    assert {tuple(records[0]) for records in files} == headers
    assert sum(len(records) - 1 for records in files) == 14


def test_csv_export_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([], "page_id long, row_no int, headers array<string>, cells array<string>, ragged boolean")
    web.export_table_csv(rows, str(tmp_path))
    assert web.read_table_csv(spark, str(tmp_path)).collect() == []


def test_cells_and_quarantine(spark, tables):
    cells = web.web_table_cells(spark, tables)
    rows = _expected_rows(tables)
    assert cells.count() == sum(len(c) for _, _, _, c, _ in rows)
    pages = pq.read_table(f"{tables}/fetched_pages.parquet").to_pandas()
    want = {}
    for pid, status, html in zip(pages.page_id, pages.http_status, pages.html):
        if pd.isna(status) or status != 200 or html is None:
            want[pid] = "fetch_failed"
        elif first_table_rows(html) is None:
            want[pid] = "no_table"
    got = {r.page_id: r.reason for r in web.web_fetch_quarantine(spark, tables).collect()}
    assert got == want


def test_element_text_matches_plain_python(spark, tables):
    pages = pq.read_table(f"{tables}/fetched_pages.parquet").to_pandas()
    pages = pages[(pages.http_status == 200) & pages.html.notna()]
    want = sorted((pid, i, t, x) for pid, html in zip(pages.page_id, pages.html)
                  for i, (t, x) in enumerate(element_texts(html, frozenset({"li", "h1"}))))
    got = sorted(tuple(r) for r in web.web_element_text(spark, tables).collect())
    assert got == want


def test_company_table_from_pages_with_other_column_orders(spark):
    # Made-up rows of four pages: usual order, another order with a repeated header, a short row, no companies.
    rows = spark.createDataFrame([
        (1, 1, ["Position", "Company", "Turnover (m)", "Change", "Staff"], [" 1[2]", "A & B [3] ", "1,234.5", "-1.8%[4]", "126,688"], False),
        (1, 2, ["Position", "Company", "Turnover (m)", "Change", "Staff"], ["2", "[1]", "n/a", "+2", "12.5"], False),
        (2, 1, ["Staff", "Company", "Staff", "Sector"], ["", "C", "9", "Trade\n"], False),
        (3, 1, ["Company", "Staff"], ["D"], True), (4, 1, ["Firm"], ["E"], False)],
        "page_id long, row_no int, headers array<string>, cells array<string>, ragged boolean")
    table, rejected = web.company_rows(rows)
    assert sorted(tuple(r) for r in table.collect()) == [
        (1, 1, 1, "A & B", None, 1234.5, -1.8, 126688, None), (1, 2, 2, None, None, None, 2.0, None, None),
        (2, 1, None, "C", "Trade", None, None, None, None)]
    assert sorted(tuple(r) for r in rejected.collect()) == [(1, 2, "staff", "12.5"), (1, 2, "turnover_m", "n/a")]


def test_company_table_of_all_pages(spark, tables, tmp_path):
    table = web.company_table_build(spark, tables, str(tmp_path))
    rows = web.extracted_rows(spark.read.parquet(f"{tables}/fetched_pages.parquet")).where("not ragged and array_contains(headers, 'Company')")
    assert table.count() == rows.count() > 0
    assert table.where("company is not null and staff is not null").count() > 0.5 * table.count()
    assert spark.read.parquet(str(tmp_path / "unreadable_cells")).columns == ["page_id", "row_no", "column_name", "value"]


def test_large_tables_are_handed_on_in_small_batches(spark, monkeypatch):
    # Made-up pages with 5,000 rows each; the reader is called as a task would call it.
    html = "<table><tr><th>n</th></tr>" + "".join(f"<tr><td>{n}</td></tr>" for n in range(5_000)) + "</table>"
    pages, readers = spark.createDataFrame([(0, "")], "page_id long, html string"), []
    monkeypatch.setattr(type(pages), "mapInPandas", lambda self, read, schema: readers.append(read))
    table_rows(pages)
    found = list(readers[0](iter([pd.DataFrame({"page_id": [1, 2], "html": [html, html]})])))
    assert max(map(len, found)) <= ROWS_AT_ONCE
    rows = pd.concat(found)
    assert [*zip(rows.page_id, rows.row_no)] == [(page, n) for page in (1, 2) for n in range(1, 5_001)]


def test_tasks_of_the_csv_export_get_single_files(spark, tmp_path):
    # 400 made-up pages with the same header: about 20 files, written by many tasks.
    rows = spark.range(4_000).selectExpr("id div 10 AS page_id", "int(id % 10 + 1) AS row_no", "array('a') AS headers",
                                         "array(string(id)) AS cells", "false AS ragged")
    web.export_table_csv(rows, str(tmp_path), rows_per_file=200)
    tasks = [pq.ParquetFile(path).metadata.num_rows for path in tmp_path.glob("numbered/part-*")]
    assert sum(tasks) == 4_000 and max(tasks) < 1_500
    assert web.read_table_csv(spark, str(tmp_path)).count() == 4_000


def test_plain_markup_is_read_without_its_attributes(monkeypatch):
    # Made-up page with 1,000 plain rows; only its script and its unquoted attribute need the standard rules.
    read, standard = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: read.append(i) or standard(self, i))
    rows = "".join(f'<tr><td class="n">{n}</td><td>a &amp; b<br></td></tr>' for n in range(1_000))
    page = f"<script>x = '<table>';</script><table border=1><tr><th>N</th><th>T</th></tr>{rows}</table>"
    headers, found = first_table_rows(page)
    assert headers == ["N", "T"] and found == [[str(n), "a & b"] for n in range(1_000)]
    assert len(read) < 20  # a tag cut by the end of a chunk is tried once more


def test_odd_markup_gives_the_standard_tree():
    # Deliberately corrupted markup, made up for the test, with the expected cells of its second row.
    cells = {"<td a=\"x>y\">1</td a=\"x>y\">": ["1"], "<TD>1</Td><td/>2": ["1", ""], "<td>a < b &lt;c&gt;": ["a < b <c>"],
             "<td>1<!-- <td>2</td> --></td>": ["1"], "<td><style><td>x</td></style>1": ["<td>x</td>1"], "<td a='\"'>1<td b=2>2": ["12", "2"],
             "<td>&am": ["&am"], "": []}
    for markup, expected in cells.items():
        assert first_table_rows(f"<table><tr><th>h</th></tr><tr>{markup}</table>")[1] == [expected], markup
    assert parse_html("<p>cut <b").text() == "cut <b"


def test_the_company_table_is_written_by_compiled_methods(spark, tmp_path, monkeypatch):
    name, limits, stage = "spark.sql.codegen.hugeMethodLimit", {}, web.stage_table
    limit = lambda: int(spark.conf.get(name))
    before = limit()
    monkeypatch.setattr(web, "stage_table", lambda df, path: limits.update({path: limit()}) or stage(df, path))
    # Made-up page; the number of staff is not readable.
    page = "<table><tr><th>Company</th><th>Staff</th></tr><tr><td>A</td><td>n/a</td></tr></table>"
    spark.createDataFrame([(1, "https://example.test/a", None, 200, "text/html", page)],
                          web.read_declared(spark, tables_dir("sf0.001"), "fetched_pages").schema).write.parquet(str(tmp_path / "fetched_pages.parquet"))
    table = web.company_table_build(spark, str(tmp_path), str(tmp_path))
    assert [(r.company, r.staff) for r in table.collect()] == [("A", None)]
    assert limits[f"{tmp_path}/companies"] == limits[f"{tmp_path}/unreadable_cells"] == 8_000 and limit() == before
