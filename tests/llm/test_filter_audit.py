"""Filter chains in every order against running them one by one, on made-up documents."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from cardpanel.llm.filter_audit import COPIES, audit_orders, count_failures, text_filters


def failures(rows):
    """Names of the filters that each row fails."""
    found = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({name for name, fails in {
            "A": len(words) < 6, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and j is not None and (i is None or j < i) for j, other, _ in rows)}.items() if fails})
    return found


def plain(rows, labels):
    failed, result = failures(rows), {}
    for part in {lang or "" for _, _, lang in rows}:
        docs = [(i, f) for (i, _, lang), f in zip(rows, failed) if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                taken = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shares[name] += len(taken)
                result[part, "".join(order), step] = [
                    len(left), len(taken), sum(name in f for _, f in gone), sum(f == {name} for _, f in docs),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in taken), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in taken)]
                gone += taken
        for key in [k for k in result if k[0] == part]:
            result[key].append(shares[key[1][key[2] - 1]])
    return result


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, content string")
    known = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    filters = text_filters(F.coalesce("text", F.lit("")), fewest_words=6)
    table = audit_orders(count_failures(docs, known, filters), [*filters, COPIES]).collect()
    found = {tuple(r[:3]): list(r[3:]) for r in table}
    assert len(found) == len(table)
    return found


def test_every_order_equals_running_it(spark):
    rng = random.Random(5)
    words = ["one", "two", "three", "four", "five", "Six", "a|b", "été", "UPPER", "seven", "eight"]
    texts = ["".join(rng.choice(words[:rng.randint(1, 11)]) + rng.choice([" ", "\n", "\x0b\t"]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(300)]
    rows += [(300, None, "en"), (301, "", "de"), (302, " \n", "en"), (None, texts[0], "en"), (None, "only without an id", "en"),
             (None, "only without an id", "fr"), (7, rows[7][1], rows[7][2]), (7, texts[3], "en"), (400, "word " * 200_000, "en")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 310, 2)}
    assert audited(spark, rows, labels) == plain(rows, labels)


def test_empty_table(spark):
    assert audited(spark, [], {}) == {}
