from __future__ import annotations

import math
from collections import Counter

from fixtures import TRANSACTIONS, edge_tables

from ledgerlens.operators.quality import profile_columns


def test_profile_equals_counting_by_hand(spark):
    extra = [("", "é", None, amount, " eur", "", "Z", "z", "") for amount in (0.0, -0.0, float("nan"), float("nan"), 1e300)]
    tables = edge_tables(spark, transactions=TRANSACTIONS + extra, cards=[]).by_name()
    rows = {(r.table_name, r.column_name): r for r in profile_columns(tables).collect()}
    assert len(rows) == 28
    for name, df in tables.items():
        data = df.collect()
        for field in df.schema:
            values = ["NaN" if isinstance(v, float) and math.isnan(v) else v for v in (row[field.name] for row in data) if v is not None]
            counts, row = Counter(values), rows[name, field.name]
            assert (row.n_rows, row.null_values, row.distinct_values) == (len(data), len(data) - len(values), len(counts))
            is_text = field.dataType.typeName() == "string"
            top = min(((-n, v) for v, n in counts.items()), default=None) if is_text else None
            assert (row.most_common, row.most_common_rows) == ((top[1], -top[0]) if top else (None, None))
            assert row.max_length == (max(map(len, values), default=None) if is_text else None)
            if field.name == "created_at":
                assert (row.earliest, row.latest) == (min(values, default=None), max(values, default=None))
    amount = rows["bank_transactions", "amount"]
    assert amount.lowest == -3.0 and math.isnan(amount.highest)
