"""Small made-up workbooks."""

import io
import zipfile


def letters(column: int) -> str:
    return (chr(64 + column // 26) if column >= 26 else "") + chr(65 + column % 26)


def tiny_workbook(header, rows, date_col=None, sheet="S") -> bytes:
    """A sheet with shared strings and one column of date-styled cells."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    strings = []

    def cell(ref, v, col):
        if v is None:
            return ""
        if isinstance(v, str):
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        style = ' s="1"' if col == date_col else ""
        return f'<c r="{ref}"{style}><v>{v}</v></c>'
    body = "".join(
        f'<row r="{r + 1}">' + "".join(cell(f"{letters(i)}{r + 1}", v, i) for i, v in enumerate(rec)) + "</row>"
        for r, rec in enumerate([header] + rows))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/'
                   f'officeDocument/2006/relationships"><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><cellXfs><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()
