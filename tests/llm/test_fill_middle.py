"""Fill-in-the-middle texts against a plain Python version, and back to the text."""

import hashlib
import re

from payledger.llm import fill_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "\n\n", "one", " one two\tthree \n", "a <P> b", "x <S", "<M>", "çà 😀 et là  $1 \\1 (b)", "end\n",
    "long " + "w\n " * 60_000, "one two three four five six",
]


def plain(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_output_matches_a_plain_version_and_restores(spark):
    rows = [(None, "no id at all", "k")] + [(i, TEXTS[i % len(TEXTS)], "k") for i in range(len(TEXTS) * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(4)
    made = fill_middle.transform(docs.withColumnRenamed("form", "n").withColumn("a.b", docs.doc_id))
    got = made.withColumn("back", fill_middle.restore("output", "form")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text)
        assert r.back == (r.text or "") and r["a.b"] == r.doc_id


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = fill_middle.transform(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
