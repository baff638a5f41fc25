import datetime as dt
import json

import pyarrow.parquet as pq
from quarry.plans import web_tables as web
from quarry.sources.html import first_table_rows


def test_table_cells_match_plain_python(spark, tables):
    pages = pq.read_table(f"{tables}/fetched_pages.parquet").to_pandas()
    pages = pages[(pages.http_status == 200) & pages.html.notna()]
    want = []
    for pid, html in zip(pages.page_id, pages.html):
        found = first_table_rows(html)
        if not found:
            continue
        headers, rows = found
        for n, cells in enumerate(rows, 1):
            for i, v in enumerate(cells):
                want.append((pid, n, i + 1, headers[i] if i < len(headers) else None, v))
    got = sorted(tuple(r) for r in web.web_table_cells(spark, tables).collect())
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2]))
