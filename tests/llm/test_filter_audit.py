from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from ledgerlens.llm import filter_audit as fa


def by_brute_force(docs, labels):
    """Apply the filters one after the other in each order, document by document."""
    first, parts = {}, defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        first[text] = min(first.get(text, doc_id), doc_id)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        parts[lang or ""].append((fails, *labels.get(doc_id, (None, None))))
    rows = {}
    for part, members in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[0][name]]
                failing = [m for m in members if m[0][name]]
                left = [m for m in left if not m[0][name]]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(sum(m[0].values()) == 1 for m in failing),
                    sum(m[1] == 1 for m in gone),
                    sum(m[2] == 1 for m in gone),
                ]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                rows[part, "".join(order), step].append(shapley[name])
    return rows


def long_text(word, n=110):
    return " ".join(f"{word}{i}" for i in range(n))


def test_equals_filtering_in_every_order(spark):
    texts = [
        ("", "en"), (None, "en"), (long_text("a"), "en"), (long_text("a"), "de"), (long_text("a"), None), (long_text("a") + " #", "en"),
        ("word " * 200, "en"), (long_text("ABCDE"), "en"), (long_text("ABCDE") + " |", "de"), ("SHORT", "de"), ("SHORT", "de"),
        (" \t\n", ""), (long_text("ü x"), "en"), ("a " * 99 + "b", "de"), ("\x1f" * 3, "en"), (long_text("b", 20_000), "en"),
    ]
    docs = [(100 - i, text, lang) for i, (text, lang) in enumerate(texts)]
    labels = {100: (1, 0), 98: (1, None), 97: (0, 1), 96: (1, 1), 91: (None, 1), 90: (1, 1), 5: (1, 1)}
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, fails int").repartition(5)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    result = fa.audit_filters(table, marks).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in result} == by_brute_force(docs, labels)
    assert len(result) == 3 * 120 * 5


def test_odd_tables(spark):
    schema, marks = "doc_id long, text string, lang string", spark.createDataFrame([(None, 1, 1)] * 2, "doc_id long, quality int, toxic int")
    assert fa.audit_filters(spark.createDataFrame([], schema), marks).isEmpty()
    # Rows without an id or given twice: one of each text is the original.
    rows = [(None, "x", "en"), (None, "x", "en"), (1, "y", "en"), (1, "y", "en"), (None, "y", "en")]
    first = fa.audit_filters(spark.createDataFrame(rows, schema), marks).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (2, 3, 0)
