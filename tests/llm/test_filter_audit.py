import re
from collections import Counter, defaultdict
from itertools import permutations

from gridcast.llm.filter_audit import audit_filters, shapley_weights
from gridcast.llm.text_filters import audit_texts

SCHEMA = "doc_id long, text string, source string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def removed_in_all_orders(names, documents):
    total = Counter()
    for order in permutations(names):
        left = list(documents)
        for name in order:
            total[name] += sum(name in d for d in left)
            left = [d for d in left if name not in d]
    return total


def test_shapley_weights_equal_all_orders():
    documents = [{"a"}, {"a", "b"}, {"b", "c"}, {"a", "b", "c"}, {"c"}, set(), {"b", "c"}]
    for names in ("a", "ab", "abc"):
        worth = [sum(any(n in d for i, n in enumerate(names) if c >> i & 1) for d in documents) for c in range(1 << len(names))]
        expected = removed_in_all_orders(names, documents)
        for name, weights in zip(names, shapley_weights(len(names)), strict=True):
            assert sum(w * v for w, v in zip(weights, worth, strict=True)) == expected[name]


def test_audit_adds_up_groups_of_the_same_part(spark):
    groups = spark.createDataFrame([("x", 1, 2), ("x", 1, 3), ("x", 3, 1), ("x", 0, 4)], "part string, failed int, rows long")
    rows = {(tuple(r.filter_order), r.step): r for r in audit_filters(groups, ["long", "short"]).collect()}
    assert len(rows) == 4
    first, second = rows[("long", "short"), 1], rows[("long", "short"), 2]
    assert (first.kept, first.removed, first.redundant, first.unique_fails, first.shapley) == (4, 6, 0, 5, 11)
    assert (second.kept, second.removed, second.redundant, second.unique_fails, second.shapley) == (4, 0, 1, 0, 1)


def brute_force(docs, labels):
    first, by_part, audit = {}, defaultdict(list), {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    for doc_id, text, source, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        by_part[source or ""].append(({n for n in fails if fails[n]}, doc_id in good, doc_id in toxic))
    for part, rows in by_part.items():
        shares = removed_in_all_orders("ABCDE", [r[0] for r in rows])
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                audit[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone), shares[name],
                )
    return audit


def test_texts_equal_brute_force(spark):
    varied = " ".join(f"w{i}" for i in range(250))
    docs = [
        (1, varied, "x", "own"), (2, varied, "y", "own"), (3, varied + " #", "x", "own"), (4, None, None, None), (5, "", "", None),
        (6, "Ünïcode word " * 300, "x", None), (7, "ABC " * 210, "y", None), (8, "ABC " * 210, "y", None),
        (9, varied + " \x0b\x0c$", "x", None), (10, "long word " * 50_000, "x", None), (11, "abc " * 210, "y", None),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (8, None, 1), (99, 1, 1)]
    found = audit_texts(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in counts) for r in found} == brute_force(docs, labels)
    assert len(found) == 3 * 600


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_texts(spark.createDataFrame([], SCHEMA), labels).isEmpty()
    twice = spark.createDataFrame([(1, "same", "x", None)] * 2, SCHEMA)
    last = audit_texts(twice, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (last.kept, last.removed) == (1, 1)
