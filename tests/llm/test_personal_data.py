"""Personal data: patterns against plain expressions, and mentions that the random field adds."""

from __future__ import annotations

import random
import re

from caseledger.llm.personal_data import find_personal_data, mask_personal_data, pattern_spans

PLAIN = {
    0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    2: r"[0-9]([\x20-]?[0-9])+",
    3: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", match[0])
            good = {0: True, 1: kind == 1 and all(int(part) <= 255 for part in match[0].split(".")),
                    2: 14 <= len(digits) <= 19 and luhn(digits), 3: 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def test_patterns_equal_plain_expressions():
    draw = random.Random(5)
    pieces = ["a", "b.", "@", "x-", "_", "1", "22", "255", "4", ".", " ", "+1", "(988) ", "ß", "-", "0", "9.8.7.6",
              "4111 1111 1111 1111", "%"]
    for _ in range(20000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 25)))
        assert [(span.start, span.kind, span.end) for span in pattern_spans(text)] == plain_spans(text), text


# Made-up addresses and numbers.
ROWS = [
    (1, "Call +1 (988) 555-2485 today. Again: 988.555.2485 or 988 555 2485, not 123 456 7890."),
    (2, "Card 4111 1111 1111 1111, also written 4111.1111.1111.1111; order 99887766."),
    (3, "Mail jane.roe42@mail.example.com; the account jane.roe42 is hers. 555 2485"),
    (4, "In 2020 there were 1234567 reports and 988 555 2485 rows."),
    (5, None), (6, ""), (6, ""), (None, "1" * 100000 + " " + "a@" * 50000),
]


def test_linked_mentions_are_added_and_others_left_alone(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = {row.doc_id: row for row in find_personal_data(docs).collect()}
    texts = dict(ROWS)
    added = {key: [(span.kind, texts[key][span.start:span.end]) for span in row.added_spans]
             for key, row in found.items()}
    assert added[1] == [("phone", "988.555.2485"), ("phone", "988 555 2485")]
    assert added[2] == [("card", "4111.1111.1111.1111")]
    assert added[3] == [("email", "jane.roe42")]
    assert not any(added[key] for key in (4, 5, 6, None))
    masked = {row.doc_id: row.text for row in mask_personal_data(docs).collect()}
    assert masked[3] == "Mail [email]; the account [email] is hers. 555 2485"
    assert masked[4] == texts[4] and masked[5] is None and masked[6] == ""


def test_a_number_is_masked_however_often_it_is_repeated(spark):
    # Made-up numbers.  In most texts numbers of this length are not personal, so their shape speaks against a phone.
    rows = [(k, f"Call +1 988 555 2485. {'Or 988 555 2485, please. ' * k}") for k in (1, 3, 4, 10, 50)]
    rows += [(50 + k, f"{'Or 988 555 2485, please. ' * k} Call +1 988 555 2485.") for k in (4, 50)]
    others = [(1000 + k, f"Row {5550000000 + 7919 * k} of the table.") for k in range(2000)]
    docs = spark.createDataFrame(rows + others, "doc_id long, text string")
    found = {r.doc_id: [span.kind for span in r.added_spans] for r in find_personal_data(docs).collect()}
    assert {key: found[key] for key, _ in rows} == {key: ["phone"] * text.count("Or") for key, text in rows}
    assert not any(found[key] for key, _ in others)
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert not any("988" in masked[key] for key, _ in rows)


def test_lists_of_one_number_are_masked_and_dates_beside_it_stay(spark):
    # Made-up numbers, listed after one space each.
    rows = [(k, f"Call +1 988 555 2485, or{' 988 555 2485' * k} today.", f"Call [phone], or{' [phone]' * k} today.") for k in range(1, 51)]
    rows += [(60, "Call +1 988 555 2485. On 12 05 2020 988 555 2485 rang.", "Call [phone]. On 12 05 2020 [phone] rang."),
             (61, "Call +1 988 555 2485! (988) 555 2485 (988) 555 2485", "Call [phone]! [phone] [phone]")]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    masked = {row.doc_id: row.text for row in mask_personal_data(docs).collect()}
    assert masked == {key: expected for key, _, expected in rows}


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame(ROWS[:3], "pattern_spans long, text string")
    assert find_personal_data(docs).where("size(pattern_spans) = 1").count() == 3
    assert find_personal_data(docs.limit(0)).count() == 0
    assert mask_personal_data(docs).columns == docs.columns
