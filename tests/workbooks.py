"""Writes small .xlsx workbooks for the tests, with dates as styled numbers."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(at: int, row: int, value, shared: list[str] | None) -> str:
    place = f'r="{chr(65 + at)}{row}"'
    if isinstance(value, dt.date):
        return f'<c {place} s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    if not isinstance(value, str):
        return f"<c {place}><v>{value}</v></c>"
    if shared is None:
        return f'<c {place} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    shared.append(value)
    return f'<c {place} t="s"><v>{len(shared) - 1}</v></c>'


def workbook(rows: list[list], share_texts: bool = False, date_format: str = "dd/mm/yyyy") -> bytes:
    """A workbook whose first sheet holds ``rows`` (text, numbers, dates or None) and whose second has a note."""
    shared: list[str] | None = [] if share_texts else None
    sheet = "".join(
        f'<row r="{n}">{"".join(_cell(i, n, v, shared) for i, v in enumerate(row) if v is not None)}</row>'
        for n, row in enumerate(rows, 1)
    )
    links = "".join(f'<Relationship Id="rId{i}" Type="{OFFICE}/worksheet" Target="worksheets/s{i}.xml"/>' for i in (1, 2))
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="A" sheetId="1" r:id="rId2"/>'
        '<sheet name="B" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}">{links}</Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode={quoteattr(date_format)}/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/worksheets/s2.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
        "xl/worksheets/s1.xml": f"<worksheet {MAIN}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
    }
    if shared is not None:
        texts = "".join(f'<si><t xml:space="preserve">{escape(t)}</t></si>' for t in shared)
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{texts}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()
