"""Property tests: parsing rules, fingerprint laws, partitioning invariance."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from payledger.functions.fingerprint import fingerprint
from payledger.functions.parsing import parse_amount

AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SPACE = st.sampled_from(["", " ", "\t", " ", "  "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789.,-+£ ", max_size=8), st.none()), min_size=1, max_size=30))
def test_amount_rule(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(parse_amount("v")).collect()]
    for v, g in zip(values, got):
        t = None if v is None else v.strip(" \t ")
        if t is not None and AMOUNT.fullmatch(t) and len(t.split(".")[0].lstrip("+-")) <= 14:
            assert g == Decimal(t).quantize(Decimal("0.0001")), v
        else:
            assert g is None, v


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.text(alphabet="abcXYZ|\\ -", max_size=6), st.one_of(st.none(), st.text(alphabet="nNaA ", max_size=3))),
        min_size=1,
        max_size=20,
    ),
    SPACE,
)
def test_fingerprint_ignores_case_and_padding(spark, rows, pad):
    df = spark.createDataFrame(rows, "a string, b string")
    plain = [r[0] for r in df.select(fingerprint(df.columns)).collect()]
    varied = spark.createDataFrame(
        [(pad + a.upper() + pad, None if b is None else b.swapcase() + pad) for a, b in rows], "a string, b string"
    )
    other = [r[0] for r in varied.select(fingerprint(varied.columns)).collect()]
    assert plain == other


def test_ledger_does_not_depend_on_partitioning(spark):
    import fixtures as fx

    from payledger.operators import canonical, dedup
    from payledger.operators import ledger as L

    def ledger(n):
        market = canonical.canonical_marketplace(dedup.first_arrivals(fx.marketplace_lines(spark).repartition(n)))
        office = canonical.canonical_backoffice(dedup.first_arrivals(fx.backoffice_lines(spark).repartition(n)))
        return sorted(L.build_ledger(market, office, fx.SETTINGS, fx.AS_OF).collect())

    assert ledger(1) == ledger(7) == ledger(3)
