"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from compare import assert_same
from thematica.plans import catalog_queries as cq
from thematica.plans import corpus_queries as co
from thematica.plans import extraction_queries as eq

TABLES = ["extractions", "fund_corpus", "security_master", "theme_catalog"]

CASES = [
    (co.distinct_tickers, co.DISTINCT_TICKERS_SQL),
    (co.ambiguous_organizations, co.AMBIGUOUS_ORGANIZATIONS_SQL),
    (co.unmatched_companies, co.UNMATCHED_COMPANIES_SQL),
    (co.funds_missing_metadata, co.FUNDS_MISSING_METADATA_SQL),
    (co.fund_coverage, co.FUND_COVERAGE_SQL),
    (eq.default_polarity, eq.DEFAULT_POLARITY_SQL),
    (eq.extraction_volume, eq.EXTRACTION_VOLUME_SQL),
    (eq.dedupe_extractions, eq.DEDUPE_EXTRACTIONS_SQL),
    (cq.catalog_differences, cq.CATALOG_DIFFERENCES_SQL),
]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    df = con.execute(sql).fetchdf()
    return df


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    got = query(spark, data_dir)
    want = duck(data_dir, sql)
    cols = got.columns
    want = want[cols]
    for c in cols:
        if str(want[c].dtype).startswith("datetime"):
            want[c] = want[c].dt.date
    assert_same(got, want, cols)
