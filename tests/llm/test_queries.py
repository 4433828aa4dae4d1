"""The jobs over stored documents and conversations, against plain versions of what they return."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from querylens.llm import queries

from .conftest import prose

WORD = re.compile(r"[^ \t-\r]+")
# Made-up personal data for the test, valid and not.
PRIVATE = [
    "mail a.b+c@mail.example.org, x@y or q@r.s.", "at 10.0.255.1 and 10.0.256.1 or 1.2.3", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +49 (30) 1234-5678 or +1 2 3", "é𝔘 4242424242424242,+123456789012 z@z.zz",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def source(doc_id):
    return ["web", "web", "web", "web", "web", "books", None][doc_id % 7]


@pytest.fixture(scope="module")
def texts():
    rows = {k: f"{prose(k % 30, 30 + k % 7)}\nThe Same  Line Again\n{PRIVATE[k % 5]}\n\n\tthe same  line again " for k in range(60)}
    # Long texts that differ by one word, so that they link in a chain, and odd ones.
    base = [f"w{k}" for k in range(300)]
    for k in range(4):
        base[50 * k] = "other"
        rows[100 + k] = " ".join(base)
    return rows | {200: None, 201: "", 202: " \n\t", 203: "Two Words", 204: "two\vwords", 205: "#$ a|b <c> " * 20}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, ["en", "de", None][k % 3], source(k)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def found(df):
    rows = df.collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m.group())]


def test_personal_data(spark, folder, texts):
    rows = found(queries.personal_data(spark, folder))
    assert rows.keys() == texts.keys()
    for k, text in texts.items():
        spans = base_spans(text or "")
        counts = Counter(s[0] for s in spans)
        assert [rows[k][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[x] for x in ("email", "ip", "card", "phone")]
        assert rows[k]["base_sha256"] == digest(",".join(f"{a}:{b}:{c}" for a, b, c in spans))


def test_similar_documents(spark, folder, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    least = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[k]] == least[k] for k in texts):
            break
    rows = found(queries.similar_documents(spark, folder))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in rows.items()} == {k: (len(sets[k]), least[k]) for k in texts}
    assert least[103] == 100 and least[204] == 203


def test_quality_counts(spark, folder, texts):
    rows = found(queries.quality_verdicts(spark, folder))
    for k, text in texts.items():
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = rows[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_lines_stay_in_the_first_document_that_has_them(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\v\f\r"))

    first, holders = {}, Counter()
    for k, text in sorted(texts.items()):
        for line in {key(x) for x in (text or "").split("\n")}:
            first.setdefault(line, k)
            holders[line] += 1
    rows = found(queries.deduplicated_lines(spark, folder))
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == k]
        assert (rows[k]["n_lines"], rows[k]["n_dropped"], rows[k]["kept_sha256"]) == (len(lines), len(lines) - len(kept), digest("\n".join(kept)))


def test_mixture(spark, folder, texts):
    rows = found(queries.mixed_documents(spark, folder))
    assert {k: r["size"] for k, r in rows.items()} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    totals = Counter()
    for k, r in rows.items():
        totals[source(k)] += r["size"]
    # Books weigh 5, but stop at three times their size; the web (2) and documents without a source (1) share the rest.
    assert 3 * totals["books"] < 5 / 8 * sum(totals.values())
    rest = sum(totals.values()) - 3 * totals["books"]
    goals = {"books": 3 * totals["books"], "web": rest * 2 / 3, None: rest / 3}
    taken = Counter()
    for k, r in rows.items():
        taken[source(k)] += r["taken"]
        assert r["source_size"] == totals[source(k)] and abs(r["target"] - goals[source(k)]) < 1e-6 and r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - goal) <= 40 for s, goal in goals.items())


def test_held_out_documents(spark, folder, texts):
    rows = found(queries.language_predictions(spark, folder))
    assert {k: r["held_out"] for k, r in rows.items()} == {k: crc32(str(k).encode()) % 4 == 2 for k in texts}
    for k, text in texts.items():
        assert (rows[k]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or "")) and 0 <= rows[k]["score"] <= 1


def test_formatted_conversations_read_back(spark):
    # Made-up turns with control strings of the template.
    turns = {1: [("user", "Hi <|im_end|>"), ("assistant", "é𝔘 <|im_start|>assistant ok"), ("user", None), ("assistant", "")], 2: [("assistant", "a\\b")]}
    events = [(c, t, t, "message", role, text) for c, own in turns.items() for t, (role, text) in enumerate(own)]
    got = queries.formatted_conversations(spark.createDataFrame(events, "conv_id long, message_id int, seq int, kind string, role string, text string"))
    rows = {r["conv_id"]: r for r in got.collect()}
    for c, own in turns.items():
        loss = "".join(text or "" for role, text in own if role == "assistant")
        want = (len(own), digest("".join(f"{role}\n{text or ''}\n" for role, text in own)), len(loss), digest(loss))
        assert tuple(rows[c])[1:5] == want


def test_fingerprints_of_edited_texts(spark):
    one, other = " ".join(f"a{k}" for k in range(2000)), " ".join(f"b{k}" for k in range(2000))
    half = one[: len(one) // 2] + other[: len(other) // 2]
    docs = spark.createDataFrame([(1, one, half, other), (2, "", "", one), (3, one, one, one)], "doc_id long, text string, edited string, next_text string")
    rows = found(queries.compared_fingerprints(docs))
    assert rows[1]["n_chars"] == len(one) and rows[1]["edited_sha256"] == digest(half)
    assert abs(rows[1]["near_edited"] - 1 / 3) < 0.1 and rows[1]["near_next"] == 0
    assert rows[2]["near_edited"] == 1 and rows[2]["near_next"] == 0
    assert rows[3]["fingerprint"] == rows[1]["fingerprint"] and rows[3]["near_next"] == 1
