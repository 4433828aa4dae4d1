"""Similarity join, mixing, pieces, language, toxicity, fluency and quality rules."""

import itertools
import os
import random

import numpy as np

from llm.conftest import prose
from querylens.llm import language_id, masked_lm, mixing, ngram_jaccard, pieces, quality, toxicity
from querylens.llm.components import connected_components


def grams(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size, num, den):
    root = {k: k for k in texts}
    sets = {k: grams(t, size) for k, t in texts.items()}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sorted(texts), 2):
            if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
                changed = True
    return {k: (len(sets[k]), r) for k, r in root.items()}


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [str(rng.randrange(400)) for _ in range(60)]
    texts = {}
    for k in range(90):  # near copies that form chains, and others
        words = list(base) if k % 3 else [str(rng.randrange(400)) for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = str(rng.randrange(400))
        texts[k] = " ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, num, den in ((3, 9, 10), (5, 4, 5)):
        got = ngram_jaccard.near_duplicates(df, words=size, threshold=(num, den)).collect()
        assert {r[0]: (r[1], r[2]) for r in got} == components(texts, size, num, den)


def test_similarity_join_of_odd_rows(odd_docs, no_docs):
    got = sorted(tuple(r) for r in ngram_jaccard.near_duplicates(odd_docs).select("doc_id", "component_id").collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (8, 8), (9, 9), (10, 10)]
    assert ngram_jaccard.near_duplicates(no_docs).count() == 0


def test_rows_that_repeat_an_id_link_by_their_own_texts(spark):
    first, second, third = ([f"{name}{k}" for k in range(60)] for name in "xyz")
    near = lambda words: " ".join(words[:-1] + ["end"])
    rows = [(5, " ".join(first)), (5, " ".join(second)), (6, near(first)), (7, near(second)), (8, " ".join(third))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in ngram_jaccard.near_duplicates(df).select("doc_id", "component_id").collect())
    assert got == [(5, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    chain = [(k, k + 1) for k in range(100, 140)]
    links = chain + [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    least = {k: k for link in links for k in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {k: v for k, v in least.items() if k != v}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_targets_share_all_words_under_the_cap():
    sizes = [100, 1000, 10, 0, 500]
    got = mixing.targets(sizes, (5, 2, 1, 5, 2), 3)
    assert abs(sum(got) - sum(sizes)) < 1e-6
    assert all(t <= 3 * s + 1e-9 for t, s in zip(got, sizes))


def test_shard_quotas_add_up():
    quotas = np.array([7, 0, 100, 33])
    assert (mixing.split_quotas(quotas, 9, 1).sum(axis=0) == quotas).all()


def test_tasks_deal_out_draws_as_one_tree_would(spark):
    quotas = np.array([7000, 0, 900, 33])
    want = mixing.split_quotas(quotas, 3000, 1)
    rows = mixing._shards_of_draws(spark, quotas, 3000, 1).collect()
    assert sorted((r["mix_no"], r["rank"]) for r in rows) == [(k, n + 1) for k, quota in enumerate(quotas) for n in range(quota)]
    got = np.zeros_like(want)
    for r in rows:
        got[r["shard"], r["mix_no"]] += 1
    assert (got == want).all()


def test_blocks_grow_in_number_not_in_size(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "'one two three' AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    planned = mixing.plan(docs, mixing.Mixture(block_words=6, shard_words=60)).collect()
    taken = {s: sum(3 * len(r["mix_shards"]) for r in planned if r["source"] == s) for s in "ab"}
    # Source a weighs 5 of 7.
    assert abs(taken["a"] - 27_000 * 5 / 7) <= 3 and abs(taken["b"] - 27_000 * 2 / 7) <= 3
    assert len({x for r in planned for x in r["mix_shards"]}) == 450


def test_mixture_meets_its_targets(spark, odd_docs, no_docs):
    rows = [(k, prose(k, 5 + k % 50), f"s{k % 3}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    small = mixing.Mixture(block_words=500, shard_words=3000)
    planned = mixing.plan(docs, small).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in planned if r["source"] == source]
        taken = sum(r["mix_size"] * len(r["mix_shards"]) for r in own)
        assert abs(taken - own[0]["mix_target"]) < 10
        assert max(len(r["mix_shards"]) for r in own) <= 3
    assert sorted(map(str, mixing.plan(docs, small).collect())) == sorted(map(str, planned))
    assert mixing.mix(docs, small).count() == sum(len(r["mix_shards"]) for r in planned)
    assert mixing.plan(odd_docs).count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == 0


def best_total(text, vocabulary):
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[s] + vocabulary.scores[text[s:end]] for s in range(end) if text[s:end] in vocabulary.ids]
        if text[end - 1] not in vocabulary.ids:
            ways.append(best[end - 1] + vocabulary.byte_score * len(text[end - 1].encode()))
        best.append(max(ways))
    return best[-1]


def test_search_finds_the_best_segmentation_and_restores_texts(odd_docs, no_docs):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {i: vocabulary.scores[p] for p, i in vocabulary.ids.items()}
    for text in (prose(2, 80).replace(" ", ""), "▁" + prose(5).replace(" ", "▁"), "aaaa𝔘" * 60):
        total = sum(score.get(i, vocabulary.byte_score) for i in pieces.search(text, vocabulary))
        assert abs(total - best_total(text, vocabulary)) < 1e-6
    rows = pieces.encode(odd_docs, vocabulary).collect()
    assert len(rows) == odd_docs.count() and all(r["restored"] for r in rows)
    assert pieces.encode(no_docs, vocabulary).count() == 0


def test_language_is_found_on_held_out_texts(spark, odd_docs, no_docs):
    words = {"en": "the of and that with", "de": "der und nicht schön mit", "fr": "le été dans où avec", "es": "el año que niño con"}
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(words[x].split(), k=30)), x) for k, x in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 160"))
    held_out = language_id.identify(docs.where("doc_id >= 160"), model).join(docs, "doc_id")
    assert held_out.where("lang_pred = lang").count() >= 78
    by_id = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_docs, model).collect()}
    assert by_id[3] == by_id[4] == by_id[5] == "und" and by_id[1] != "und"
    assert language_id.identify(odd_docs, language_id.fit(no_docs)).where("lang_pred != 'und'").count() == 0


def test_chain_learns_later_categories_from_earlier_ones(spark, odd_docs, no_docs):
    # Made-up insults and threats; a text is severe if it holds both.
    rows = []
    for k in range(800):
        insult, threat = k % 4 == 0, k % 3 == 0
        rows.append((k, prose(k) + " blockhead" * insult + " beware" * threat, int(insult), int(threat), int(insult and threat)))
    df = spark.createDataFrame(rows, "doc_id long, text string, insult int, threat int, severe int")
    chain = ("insult", "threat", "severe")
    model = toxicity.fit(df.where("doc_id < 600"), df.drop("text"), chain)
    held_out = toxicity.score(df.where("doc_id >= 600"), model).join(df, "doc_id")
    for c in chain:
        assert held_out.where(f"is_{c} = ({c} = 1)").count() >= 195
    assert toxicity.score(odd_docs, model).where("is_insult OR is_severe").count() == 0
    none = toxicity.fit(no_docs, df.drop("text"), chain)
    assert toxicity.without_toxic(odd_docs, none, "severe").count() == odd_docs.count()


def test_fluent_texts_score_above_shuffled_ones(spark, odd_docs, no_docs):
    text = "we saw that the man and the dog went to the house by the sea . "
    rng = random.Random(2)
    mixed = [" ".join(rng.sample(w := (text * 8).split(), len(w))) for _ in range(20)]
    docs = spark.createDataFrame([(k, text * 20) for k in range(300)], "doc_id long, text string")
    model = masked_lm.fit(docs)
    tests = spark.createDataFrame([(0, text * 8)] + list(enumerate(mixed, 1)), "doc_id long, text string")
    scores = {r["doc_id"]: r["per_token"] for r in masked_lm.score(tests, model).collect()}
    assert scores.pop(0) > max(scores.values()) + 0.5
    odd = {r["doc_id"]: r for r in masked_lm.score(odd_docs, model).collect()}
    assert odd[3]["per_token"] is None and odd[3]["n_tokens"] == 0 and odd[7]["n_tokens"] == 30_000
    assert masked_lm.score(odd_docs, masked_lm.fit(no_docs)).count() == odd_docs.count()


def test_every_repeated_word_has_its_own_likelihood(spark):
    # Made-up words: each "k...er" follows its own "a...", and ends like all the others.
    pairs = [f"a{k} k{k}er" for k in range(400)]
    docs = spark.createDataFrame([(k, " ".join(random.Random(k).sample(pairs, 400))) for k in range(40)], "doc_id long, text string")
    model = masked_lm.fit(docs)
    tokens = model.words.tokenize(" ".join(pairs))
    assert len(set(tokens)) == 800 and len(model.words.own) == 800
    row, places = masked_lm._sequence([np.array([t]) for t in range(1, len(model.words.parent) // 2 + 1)])
    assert abs(np.exp(masked_lm.Network.start(model.words).log_probabilities(row, places)).sum() - 1) < 1e-3
    swapped = [(0, "a1 k1er a2 k2er"), (1, "a1 k3er a2 k4er")]
    scores = masked_lm.score(spark.createDataFrame(swapped, "doc_id long, text string"), model).collect()
    assert len({r["per_token"] for r in scores}) == 2


def test_quality_counts_and_verdicts(spark, odd_docs, no_docs):
    words = [random.Random(k).choices(prose(1, 18).split(), k=120) for k in range(101)]
    good = [(k, " ".join(w) + ".", "en") for k, w in enumerate(words[:100])]
    # Made-up junk: symbols after each word, a repeated phrase, too few words, and words that the language lacks.
    junk = [
        (100, " ".join(w + "&&&###" for w in words[100]), "en"), (101, "a b c d e " * 9, "en"), (102, "a b", "en"),
        (103, " ".join(w[::-1] for w in words[100]), "en"),
    ]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    limits = quality.Limits()
    rows = {r["doc_id"]: r for r in quality.judge(docs, quality.references(docs.where("doc_id < 100")), limits).collect()}
    assert [k for k, r in rows.items() if not r["kept"]] == [100, 101, 102, 103]
    assert rows[100]["char_distance"] > limits.char_distance and not rows[100]["base_failed"]
    assert rows[103]["char_distance"] <= limits.char_distance < 1 and rows[103]["word_distance"] > limits.word_distance
    assert rows[101]["n_repeat_words"] == 45 and rows[101]["base_failed"] and not rows[103]["base_failed"]
    assert quality.text_counts("a b\n \na b\nc\x0b#d ü") == (7, 8, 1, 1, 0)
    assert quality.judge(odd_docs, quality.references(no_docs)).count() == odd_docs.count()


def test_ways_to_tokens_take_less_memory_than_the_network():
    counts = np.arange(5, 50_005)
    network = masked_lm.Network.start(masked_lm.Vocabulary.of(np.arange(50_000, dtype=np.uint64), counts, 1000, 1000))
    assert sum(x.nbytes for x in network._ways) < network.vectors.nbytes
    low, top = network.ways(np.array([7, 7]))
    assert (np.bincount(low[0]) + np.bincount(top[0])).tolist() == [len(low[0]) // 2 + len(top[0]) // 2] * 2


def test_most_turns_are_made_for_all_tokens_of_a_branch_at_once():
    counts = 1_000_000 // np.arange(1, 20_001)
    network = masked_lm.Network.start(masked_lm.Vocabulary.of(np.arange(20_000, dtype=np.uint64), counts, 1000, 1000))
    rng = np.random.default_rng(1)
    network.vectors += rng.normal(0, 0.1, network.vectors.shape).astype(np.float32)
    tokens = 1 + rng.choice(20_000, 3000, p=counts / counts.sum())
    row, places = masked_lm._sequence([tokens])
    low, upper = network.ways(tokens)
    assert len(network.below(tokens)[0]) == len(low[0]) < len(upper[0]) / 2
    # The same likelihoods as from every token's turns one by one.
    hidden, total = network.hidden(row, places)[1], np.zeros(len(tokens))
    for which, nodes, turn in (low, upper):
        np.subtract.at(total, which, np.log1p(np.exp(-turn * (hidden[which] * network.vectors[nodes]).sum(axis=1))))
    assert np.allclose(network.log_probabilities(row, places), total, atol=1e-4)
    # A step moves each vector along the slope of the likelihood.
    trainer, before = masked_lm._Trainer(network), network.vectors.copy()
    trainer.step(row, places)
    slopes = (network.vectors - before) * np.sqrt(1 + trainer.learned)[:, None] / trainer.rate
    for part in (slice(0, 64), slice(64, 64 + 20_000), slice(-63, None), slice(-3000, -63)):
        ends = []
        for way in (1e-2, -1e-2):
            network.vectors = before.copy()
            network.vectors[part] += way * slopes[part] / np.linalg.norm(slopes[part])
            ends.append(network.log_probabilities(row, places).sum())
        assert np.isclose((ends[0] - ends[1]) / 2e-2, np.linalg.norm(slopes[part]), rtol=0.02)
