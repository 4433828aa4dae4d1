"""Personal data, chat formatting and fingerprints against plain Python versions."""

import hashlib
import re
import time

from pyspark.sql import functions as F

from querylens.llm import chat, fingerprints, pii

# Made up for the test: none of these addresses and numbers belongs to anyone.
PERSONAL = [
    "write to a.b@example.com, c@d.e_x@y.zz or @none, a@b",
    "hosts 10.0.0.1 999.1.1.1 1.2.3.4.5 0001.2.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, order 79927398713",
    "call +1 (202) 555-0143 or +49 30 1234, now",
    "ünïcode 𝔘 then me@example.org " * 3,
    "1 " * 3000 + "a" * 50_000,
    "iban GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "", None,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def spans(text):
    text = re.sub("a{50000}", lambda m: "-" * len(m[0]), text or "")  # the plain patterns are slow on long runs
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if confirmed(k, m[0])]


def test_base_spans_match_the_plain_patterns(spark):
    df = spark.createDataFrame(list(enumerate(PERSONAL)), "k int, text string")
    for r in pii.find(df).collect():
        assert [tuple(s)[:3] for s in r["pii"] if s["kind"] in PATTERNS] == spans(r["text"]), r["text"]


def test_accounts_need_their_check_digits(spark):
    df = spark.createDataFrame([(t,) for t in PERSONAL[6:7]], "text string")
    assert [s["kind"] for s in pii.find(df).first()["pii"] if s["kind"] == "iban"] == ["iban"]


def test_accounts_end_where_their_country_says(spark):
    # Made-up sentences around published sample accounts.
    texts = ["IBAN DE89370400440532013000 BIC COBADEFFXXX", "Konto DE89 3704 0044 0532 0130 00 Danke", "bank NO9386011117947 OK", "bank NO9386011117948 OK"]
    clean = pii.redact(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r[0] for r in clean.collect()] == ["IBAN <iban> BIC COBADEFFXXX", "Konto <iban> Danke", "bank <iban> OK", texts[3]]


def test_many_numbers_and_addresses_take_linear_time(spark):
    n = 100_000
    # Made up: an exported table, as one text.
    text = "\n".join(f"{k} {k * 7} a{k}@example.org" for k in range(n))
    docs = spark.createDataFrame([(text, 1, 2)], "text string, _spans int, _pii_email int")
    start = time.monotonic()
    row = pii.find(docs).select("_pii_email", F.size("pii").alias("n"), F.element_at("pii", -1)["end"].alias("last")).first()
    assert tuple(row) == (2, n, len(text))
    clean = pii.redact(docs).first()
    assert clean["text"] == "\n".join(f"{k} {k * 7} <email>" for k in range(n)) and clean["_spans"] == 1
    assert time.monotonic() - start < 60


def test_redaction_replaces_spans_and_nothing_else(spark, odd_docs):
    df = spark.createDataFrame([("mail me@example.org or 10.0.0.1!",), ("nothing",), (None,)], "text string")
    assert [r[0] for r in pii.redact(df).collect()] == ["mail <email> or <ip>!", "nothing", None]
    assert pii.redact(odd_docs).exceptAll(odd_docs).count() == 0


def test_log_events_fold_into_final_messages(spark):
    # Made-up chat events.
    events = [
        (1, 1, 1, "message", "user", "hi"), (1, 2, 2, "delta", "assistant", "He"), (1, 3, 2, "delta", None, "llo"),
        (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "Good "), (1, 6, 2, "delta", None, "day"),
        (1, 7, 1, "edit", None, "hello"), (2, 1, 1, None, None, None),
    ]
    df = spark.createDataFrame(events, "conv_id long, seq int, message_id int, kind string, role string, text string")
    got = chat.replay(df).orderBy("conv_id", "position").select("role", "text").collect()
    assert [tuple(r) for r in got] == [("user", "hello"), ("assistant", "Good day"), ("", "")]
    assert chat.render(chat.replay(df.limit(0))).count() == 0


def test_rendered_turns_read_back(spark):
    # Made up: texts and roles that imitate the template's marks.
    turns = [
        ("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|x<\\\\|<|"), ("a\n|%0A", "x<"),
        ("assistant", ""), ("", "\n\n"),
    ]
    df = spark.createDataFrame(
        [(1, k, k, r, t) for k, (r, t) in enumerate(turns)],
        "conv_id int, position int, message_id int, role string, text string",
    )
    row = chat.render(df).select(
        chat.parse(chat.formatted(F.col("segments"))).alias("turns"), chat.trained_text(F.col("segments")).alias("loss")
    ).first()
    assert [tuple(t) for t in row["turns"]] == turns
    assert row["loss"] == "".join(t for r, t in turns if r == "assistant")


def test_sketches_estimate_shared_shingles(spark):
    words = [hashlib.md5(str(k).encode()).hexdigest()[:6] for k in range(6000)]
    long, half, short = " ".join(words[:4000]), " ".join(words[2000:6000]), " ".join(words[:100])
    df = spark.createDataFrame([(long, half, short, "two words", "", None)], "l string, h string, s string, w string, e string, n string")
    df = df.withColumns({c: fingerprints.words(F.col(c)) for c in df.columns})
    df = df.withColumns({c: fingerprints.sketch(F.col(c)) for c in df.columns})
    df = df.withColumn("both", fingerprints.merge(F.col("l"), F.col("h")))
    sk = {c: F.col(c) for c in df.columns}
    like, part = fingerprints.likeness, fingerprints.containment
    got = df.select(
        like(sk["l"], sk["h"]), part(sk["l"], sk["h"]), part(sk["s"], sk["l"]), like(sk["w"], sk["w"]),
        like(sk["e"], sk["n"]), like(sk["e"], sk["l"]), like(sk["both"], sk["l"]),
    ).first()
    for value, wanted in zip(got, (1 / 3, 0.5, 1, 1, 1, 0, 2 / 3)):
        assert abs(value - wanted) < 0.1


def test_long_texts_of_few_shingles_keep_them_all(spark):
    line = [f"w{k}" for k in range(31)]
    texts = (" ".join(line * 32), " ".join((line[:-1] + ["other"]) * 32))
    df = spark.createDataFrame([texts], "a string, b string")
    df = df.withColumns({c: fingerprints.words(F.col(c)) for c in df.columns})
    df = df.withColumns({c: fingerprints.sketch(F.col(c)) for c in df.columns})
    size, whole, like = df.select(F.size("a"), F.get("a", F.lit(0)), fingerprints.likeness(F.col("a"), F.col("b"))).first()
    # Five of the 31 shingles hold the changed word.
    assert (size, whole, like) == (32, 1, 26 / 36)
