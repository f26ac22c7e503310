"""Pattern matches against plain scans, and what the models add to them.

All credentials, addresses and numbers here are made up for the tests.
"""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from talentgrid.llm import personal_data, secret_scan
from talentgrid.llm.buffers import overlaps
from tests.llm.corpus import ODD_ROWS, documents, prose

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_personal(text):
    for kind, pattern in PERSONAL.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
            if {"email": True, "phone": 9 <= len(digits) <= 15,
                    "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0}[kind]:
                yield kind, *m.span()


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text("ab.@-_% 1", max_size=40), st.text("0129.+ -()x", max_size=60),
                 st.lists(st.sampled_from(["4111 1111-1111 1111", "1.2.3.4", "a@b.cd", "é@b.c", "+1 (23) 456-7890",
                                           "256.1.1.1", "0", ".", " ", "-", "٣"])).map("".join)))
def test_personal_patterns_match_a_plain_scan(text):
    assert personal_data.pattern_spans(text) == list(plain_personal(text))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["password", "TOKEN", "api_key", "apikey", "ſecret", "toKen", "=", ":", '"', " ",
                                 "AKIA", "ABCDEFG", "0123456789abcdef", "a", "é", "Zz9/", "deadbeef"])).map("".join))
def test_secret_patterns_match_a_plain_scan(text):
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                        re.I | re.A)
    assert secret_scan.pattern_spans("assign", text) == [
        m.span() for m in assign.finditer(text) if len(m[2]) >= 12]
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 18), ("hex", "[0-9a-f]+", 16)):
        assert secret_scan.pattern_spans(kind, text) == [
            m.span() for m in re.finditer(pattern, text) if len(m[0]) >= least]


def test_repeated_numbers_take_the_label_of_a_recognised_one():
    rng = random.Random(4)
    phone = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = []
    for _ in range(300):
        number = phone()
        texts.append(f"{prose(rng, 5)} +1 {number} then {rng.randrange(10**5)} and +1 {number} {prose(rng, 3)}")
    field = personal_data.fit_field(texts)
    nodes = personal_data.read_nodes("call +1 (321) 555-1234 or room 17, again +1 (321) 555-1234")
    chance = field.marginals(nodes)
    phone = personal_data.LABELS.index("phone")
    assert nodes.skip and chance[0, phone] > 0.9 and chance[-1, phone] > 0.9 and chance[1, 0] > 0.9
    assert (field.skip.argmax(axis=1)[phone]) == phone


def test_bare_repeats_of_recognised_numbers_are_found_far_away(spark):
    rng = random.Random(14)
    phone = lambda: f"{rng.randrange(100, 999)} 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"{prose(rng, 9)} +1 {phone()} {prose(rng, 5)} {rng.randrange(10**4)} {prose(rng, 9)}") for i in range(200)]
    number, other = phone(), phone()
    middle = " ".join(f"{prose(rng, 3)} {rng.randrange(10**rng.randrange(1, 6))}" for _ in range(400))
    text = f"call +1 {number} {middle} again {number} or x{prose(rng, 2)} {other} end"
    docs = documents(spark, [*rows, (1000, text)])
    field = personal_data.fit_personal_data_model(docs)
    found = personal_data.find_personal_data(docs.where("doc_id = 1000"), field).first().spans
    added = [text[s.start:s.end].strip() for s in found if s.found_by == "field"]
    assert added == [number] and [s.kind for s in found] == ["phone", "phone"]


def test_rare_secrets_are_learned_from(spark):
    rng = random.Random(15)
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40))
    rows = [(i, prose(rng, 20)) for i in range(3000)]
    rows += [(5000 + i, f"some_request_handler total_value password = {key()} {prose(rng, 30)}") for i in range(12)]
    secret = key()
    docs = documents(spark, [*rows, (9000, f"then {secret} and some_total_request_handler_value_2")])
    model = secret_scan.fit_randomness_model(docs, sample=10)
    (row,) = secret_scan.find_secrets(docs.where("doc_id = 9000"), model).collect()
    assert [(s.kind, s.end - s.start) for s in row.spans] == [("random", 40)]


def test_random_strings_are_told_from_identifiers():
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = lambda: "".join(rng.choices(letters, k=32))
    names = ["user", "account", "value", "index", "total", "request", "handler", "config", "v2", "id3"]
    name = lambda: "_".join(rng.choices(names, k=5))
    model = secret_scan.fit_randomness([key() for _ in range(400)], [name() for _ in range(400)])
    assert sum(model.is_random(key()) for _ in range(100)) >= 95
    assert sum(model.is_random(name()) for _ in range(100)) <= 5


def test_every_row_has_a_result(spark):
    rows = ODD_ROWS + [(1, "mail a.b@example.org token = 'abcdef0123456789abcdef'"), (2, "é 10.0.0.1 x")]
    docs = documents(spark, rows)
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data_model(docs)).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.found_by == "pattern"] for r in found}
    assert spans[1] == [("email", 5, 20)] and spans[2] == [("ip", 2, 10)] and spans[900] == []
    found = secret_scan.find_secrets(docs, secret_scan.fit_randomness_model(docs)).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.found_by == "pattern"] for r in found}
    assert spans[1] == [("assign", 21, 52), ("hex", 30, 52)] and spans[901] == []
    none = docs.limit(0)
    assert secret_scan.find_secrets(none, secret_scan.fit_randomness_model(none)).count() == 0
    assert personal_data.find_personal_data(none, personal_data.fit_personal_data_model(none)).count() == 0


@given(*[st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)).map(lambda s: (s[0], s[0] + s[1])))] * 2)
def test_overlaps_match_a_plain_comparison(spans, taken):
    assert list(overlaps(spans, taken)) == [any(a < end and start < b for a, b in taken) for start, end in spans]
