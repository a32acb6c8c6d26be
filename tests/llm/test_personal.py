"""All addresses and numbers here are made up for the tests."""

import random
import re

from tardy.llm.personal import candidates, find_personal_data, personal_data, train_selector

from .texts import ODD, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(k, start, end) for start, _, end, k in sorted(found)]


def test_base_spans_equal_brute_force(spark):
    r = random.Random(3)
    parts = ["a.b@c.de", "@", ".", "x@y", "%", "+1 (389) 555-5010", "+", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "256.1.1.1", "1.2.3", "é", "\U0001f600", "7", "-", "0", "\n"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 14))) for _ in range(1500)]
    texts += ["a.b@c.d%x@y.z", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111 1", "0" * 20, *ODD]
    rows = find_personal_data(documents(spark, texts, base=texts, kind=texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.base] == brute(texts[row.doc_id]), texts[row.doc_id]
        assert all(texts[row.doc_id][s.start : s.end] == s.text for s in [*row.base, *row.added])


def test_long_runs_end_in_time(spark):
    texts = ["a" * 300_000, "a." * 200_000, "x@" + "a." * 100_000, "1" * 300_000, "1 " * 20_000, "1." * 20_000, "+1" + " " * 300_000, "(" * 300_000]
    assert find_personal_data(documents(spark, texts)).count() == len(texts)


def test_trees_add_numbers_that_look_like_phones(spark):
    r = random.Random(4)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    texts = []
    for _ in range(600):
        texts.append(f"you may call +1 ({number(3)}) 555-{number(4)} today")
        texts.append(f"the order {number(9)} was shipped in {number(4)} boxes of {number(8)}")
    texts += [f"you may call ({number(3)}) 555-{number(4)} today" for _ in range(20)]
    rows = {x.doc_id: x for x in find_personal_data(documents(spark, texts)).collect()}
    assert sum(bool(rows[i].added) for i in range(1200, 1220)) >= 15
    assert not any(rows[i].added for i in range(1, 1200, 2))


def test_other_spellings_are_found_at_the_stated_precision(spark):
    """Numbers without a plus sign, addresses in words and dotted cards among order numbers, dates and failed cards."""
    r = random.Random(5)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))

    def card(right, sep):
        digits = "4" + number(14)
        last = next(d for d in "0123456789" if valid("card", digits + d))
        digits += last if right else str((int(last) + 1) % 10)
        return sep.join(digits[i : i + 4] for i in range(0, 16, 4))

    def address(at, dot):
        return f"{r.choice(['ann', 'bo', 'cyd'])}.{number(3)}{at}mail{number(2)}{dot}example"

    texts, wanted = [], {}
    for i in range(3000):
        usual = i % 3
        phone = f"({number(3)}) 555-{number(4)}"
        spans = [f"+1 {phone}" if usual else phone, address("@", ".") if usual else address(" (at) ", " (dot) "), card(True, " " if usual else ".")]
        noise = [f"order {number(9)}", f"on 20{number(2)}-{number(2)}-{number(2)}", f"ref {card(False, '.')}", f"build {number(8)}"]
        if not usual:
            wanted[i] = spans
        parts = [r.choice(spans), *noise] if usual else [*spans, *noise]
        r.shuffle(parts)
        texts.append(" , ".join(parts))
    added = [(x.doc_id, s.text) for x in find_personal_data(documents(spark, texts)).collect() for s in x.added]
    right = sum(text in wanted.get(i, []) for i, text in added)
    assert right >= 0.9 * len(added)
    assert right >= 0.8 * sum(map(len, wanted.values()))


def test_few_addresses_among_very_many_numbers_are_learned_from(spark):
    addresses = [f"write to ann.{i}@mail{i}.example today" for i in range(10, 22)]
    addresses += [f"write to ann.{i} (at) mail{i} (dot) example today" for i in range(30, 36)]
    numbers = candidates(documents(spark, [f"order {i}" for i in range(123456700, 123456800)]))
    many = spark.range(10_000).crossJoin(numbers.drop("start")).withColumnRenamed("id", "start").select(numbers.columns)
    selector = train_selector(candidates(documents(spark, addresses)).union(many))
    assert selector is not None and list(selector.thresholds) == ["email"]


def test_tables_without_anything_to_learn_from(spark, data_dir):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert [(r.base, r.added) for r in find_personal_data(documents(spark, ["clean", None])).collect()] == [([], [])] * 2
    assert personal_data(spark, f"{data_dir}/sf0.001").where("spans <> ''").count() > 0
