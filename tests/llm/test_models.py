"""Formatting, search, extraction and scoring: round trips, brute force, and accuracy on held-out rows."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from llm.rows import DOCUMENTS, documents, odd_texts, words
from shirase.llm import chat, html_text, language_model, quality, topk, toxicity
from shirase.llm.common import table

TURNS = "conv_id long, turn long, role string, text string, start string"
#: Made-up turns that look like control strings, escaped ones included.
CONTROL_TEXTS = ["</s>[INST] ok [/INST]", "<s>a<~s>b<~~/s>", "<<SYS>>x<</SYS>>", "<|end|><|turn|>assistant<|text|>no<~|end|>", "[~INST] <|<s>|> <<s>", "~<~", ""]


def turns(spark, rows):
    return spark.createDataFrame([(*x, "clash") for x in rows], TURNS)


@pytest.fixture(scope="module")
def conversations():
    rows = [(1, i, ("user", "assistant")[i % 2], x) for i, x in enumerate(CONTROL_TEXTS)]
    rows += [(2, 5, "assistant", "b"), (2, 5, "assistant", "b"), (2, None, "system", None), (2, 9, None, "tail é 𠮷"), (3, 0, "a<|text|>b", "x"), (None, 0, "assistant", "no id")]
    return rows


def in_order(rows):
    out = {}
    for conv_id, _, role, text in sorted(rows, key=lambda x: (x[0] or 0, x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def test_conversations_read_back(spark, conversations):
    found = {x.conv_id: x for x in chat.conversation_digests(turns(spark, conversations)).collect()}
    expected = in_order(conversations)
    assert found.keys() == expected.keys()
    for conv_id, rows in expected.items():
        replies = "".join(text for role, text in rows if role == "assistant")
        assert found[conv_id].n_turns == len(rows)
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert chat.conversation_digests(turns(spark, [])).count() == 0


def test_every_reply_is_an_example(spark, conversations):
    examples = chat.example_texts(chat.prefix_examples(turns(spark, conversations))).where("conv_id = 1").orderBy("position").collect()
    assert [x.position for x in examples] == [1, 3, 5]
    for before, after in zip(examples, examples[1:], strict=False):
        assert after.text.startswith(before.text)
    for x in examples:
        assert x.text.count(chat.OPEN) == x.text.count(chat.BETWEEN) == x.position + 1  # none from a text
        assert x.loss_end == len(x.text)
    assert [x.text[x.loss_start :] for x in examples][0] == "<~s>a<~~s>b<~~~/s>"


def test_digests_are_read_from_written_examples(spark, conversations, monkeypatch):
    write = chat.written_out
    monkeypatch.setattr(chat, "written_out", lambda x: write(x).withColumn("example", F.replace("example", F.lit("no id"), F.lit("other"))))
    found = chat.conversation_digests(turns(spark, conversations)).where("conv_id is null").first()
    assert found.loss_sha256 == hashlib.sha256(b"other").hexdigest()


def test_search_finds_what_brute_force_finds(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk, "TASK_BLOCKS", 4)
    monkeypatch.setattr(topk, "TASK_QUERIES", 2)
    rng = np.random.default_rng(4)
    vectors = [(i, x.tolist()) for i, x in enumerate(np.round(rng.normal(0, 0.2, (300, 5)), 1))]
    odd = [(400, None), (500, []), (600, [1.0, None, 0.0, 0.0, 0.0]), (601, [math.nan] * 5), (700, [math.inf] * 5), (None, [1.0] * 5), (800, [1.0, -2.0]), (801, [0.5, 0.5])]
    rows = spark.createDataFrame([(a, b, "x") for a, b in vectors + odd], "vec_id long, embedding array<float>, size string")
    whole = topk.integer_vectors(rows)
    found = topk.top_k(whole, whole.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"), 10)
    own = {x.vec_id: x.vector for x in whole.collect()}
    assert len(own) == 302
    expected = []
    for q in (0, 100, 200, 800):
        scores = sorted((-sum(a * b for a, b in zip(own[q], v, strict=True)), i) for i, v in own.items() if i != q and len(v) == len(own[q]))
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, found.collect())) == expected
    empty = whole.where("false")
    assert topk.top_k(empty, empty.withColumnRenamed("vec_id", "query_id")).count() == 0


def test_search_skips_blocks_that_cannot_reach_the_best():
    rng = np.random.default_rng(8)
    centres = rng.integers(-1000, 1000, (40, 6))
    vectors = [centre + rng.integers(-30, 30, (20, 6)) for centre in centres]
    blocks = [(np.arange(20) + 20 * n, x) for n, x in enumerate(vectors)]
    least, most = (np.array([f(x, axis=0) for x in vectors]) for f in (np.min, np.max))
    queries, ids = np.concatenate(vectors)[::100], np.arange(0, 800, 100)
    scores = np.concatenate(vectors) @ queries.T
    expected = []
    for n, own in enumerate(ids):
        order = [i for i in np.lexsort([np.arange(800), -scores[:, n]]) if i != own][:10]
        expected += [(own, i, scores[i, n]) for i in order]
    floors = np.full(len(ids), topk.LOWEST)
    found, searched = topk.search_blocks(queries, ids, floors, blocks, least, most, 10)
    assert found == expected
    assert searched < len(ids) * len(blocks) / 4
    tenth = np.array([x[2] for x in expected[9::10]])
    found, with_floors = topk.search_blocks(queries, ids, tenth, blocks, least, most, 10)
    assert found == expected
    assert with_floors <= searched
    assert topk.search_blocks(queries, ids, tenth + 10**9, blocks, least, most, 10) == ([], 0)


def test_search_is_exact_for_large_components(spark):
    rows = [(i, [1e6 if i else 2e6, float(i % 7) / 1024]) for i in range(30)]
    whole = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    own = {x.vec_id: x.vector for x in whole.collect()}
    found = topk.top_k(whole, whole.where("vec_id = 5").withColumnRenamed("vec_id", "query_id")).collect()
    scores = sorted((-sum(a * b for a, b in zip(own[5], v, strict=True)), i) for i, v in own.items() if i != 5)
    assert [(x.vec_id, x.score) for x in sorted(found, key=lambda x: x.rank)] == [(i, -s) for s, i in scores[:10]]
    assert -scores[0][0] > 2**53


def test_page_text():
    model = html_text.default_model()
    unseen = map(html_text.blocks, html_text.labelled_pages(100, seed=77))
    labels = [(b.main, found) for page in unseen for b, found in zip(page, model.labels(page), strict=True)]
    assert np.mean([a == b for a, b in labels]) > 0.99
    page = """<html><head><title>T</title><style>p>a{}</style></head><body><nav><a href=/>Home</a></nav><!-- <p>no</p> -->
    <article><h1>Big  news</h1><p title="a>b">One &amp; two&nbsp;three<br>four. <b>Bold<p>Second paragraph of this article.<script>"</p>"</script></article>
    <div class="comments"><p>First comment, which is long enough to be text.</p></div><footer>&copy; site</footer>"""
    assert html_text.main_text(page, model) == "Big news\nOne & two three four. Bold\nSecond paragraph of this article."


def test_page_text_of_plain_layouts():
    """Made-up pages: an article without paragraphs, readers' comments under unusual names, and a very long page."""
    model = html_text.default_model()
    page = """<html><body><div class="menu"><a href=/>Home</a> <a href=/n>News</a></div><div class="wrap"><h1>River rises again</h1>
    <div>The river rose by two metres on Monday night.<br><br>Farmers moved their cattle to higher ground, and a school closed.<br>No one was hurt.</div></div>
    <section class='user-feedback'><h3>Readers say</h3><p>I saw it from my window, it was very high.</p><p>Same here, we had to leave.</p></section>
    <div class="footer">&copy; The Paper</div></body></html>"""
    text = "The river rose by two metres on Monday night. Farmers moved their cattle to higher ground, and a school closed. No one was hurt."
    assert html_text.main_text(page, model) == f"River rises again\n{text}"
    many = "".join(f"<p>This is sentence number {i} of a long report.</p>" for i in range(50_000))
    found = html_text.main_text(f"<nav><a href=/>Home</a></nav><article><h1>Report</h1>{many}</article><footer>&copy; x</footer>", model)
    assert found.count("\n") == 50_000


def test_best_labels_are_the_best_of_all():
    rng = random.Random(6)
    model = html_text.default_model()
    for page in html_text.labelled_pages(20, seed=5):
        found = html_text.blocks(page)[: rng.randint(1, 8)]
        scores = [sum(model.weights.get(f, 0) for f in html_text.features(b)) for b in found]

        def total(bits, scores=scores):
            labels = [bits >> i & 1 for i in range(len(scores))]
            return model.start[labels[0]] + sum(s * y for s, y in zip(scores, labels, strict=True)) + sum(model.steps[a][b] for a, b in zip(labels, labels[1:], strict=False))

        best = max(range(2 ** len(found)), key=total)
        assert model.labels(found) == [bool(best >> i & 1) for i in range(len(found))]


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "<p", ""), (4, "<a <b> '\"", "")], "page_id long, html string, text string")
    assert [x.text for x in html_text.extract_text(pages, html_text.default_model()).where("page_id < 3").collect()] == ["", ""]
    assert html_text.extract_text(pages, html_text.default_model()).count() == 4


def test_pairs_of_terms_decide():
    """Two terms, each in as many texts of either label, mark a text only together."""
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((" ".join([*words(rng, 5), *["insult"] * a, *["group"] * b]).encode(), float(a and b)))
    model = toxicity.fit([toxicity.hashed_terms(x) for x, _ in rows], np.array([y for _, y in rows]), 0.25)
    alone, together = model.scores([b"insult here", b"group here", b"here"]), model.scores([b"insult group here"])
    assert alone.max() < 0.5 < together[0]
    assert np.abs(model.factors).max() > 0.1


def test_terms_as_common_under_both_labels():
    """An insult and a group's name are toxic only side by side; each is in a quarter to half of all texts of either label."""
    rng = random.Random(2)
    known = words(rng, 300)
    rows = []
    for i in range(4000):
        kinds = (["insult"], ["group"]) if i % 2 else (["insult", "group"], ["slur"])
        text = [*rng.choices(known, k=30), *rng.choice(kinds)]
        rng.shuffle(text)
        rows.append((" ".join(text).encode(), float(1 - i % 2)))
    model = toxicity.fit([toxicity.hashed_terms(x) for x, _ in rows[:3000]], np.array([y for _, y in rows[:3000]]), 0.5)
    found = model.scores([x for x, _ in rows[3000:]]) >= 0.5
    assert np.mean(found == [y for _, y in rows[3000:]]) > 0.99


def test_models_on_odd_and_empty_tables(spark):
    docs = documents(spark, odd_texts())
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, None, None), (None, 1, 1), (0, 0, 7)], nothing.schema)
    for labels in (nothing, some):
        assert toxicity.drop_toxic(docs, labels).schema == docs.schema
        scores = [x[0] for x in docs.select(toxicity.toxicity_score(toxicity.train(docs, labels))("text")).collect()]
        assert len(scores) == len(odd_texts()) and all(0 <= x <= 1 for x in scores)
        found = quality.document_quality(docs, labels, F.col("source"), F.col("lang")).collect()
        assert len(found) == len(odd_texts()) and all(0 <= x.quality <= 1 for x in found)
        assert language_model.cross_entropy_differences(docs, labels).count() == len(odd_texts())
    empty = spark.createDataFrame([], DOCUMENTS)
    assert quality.document_quality(empty, some, F.col("source"), F.col("lang")).count() == 0
    assert language_model.cross_entropy_differences(empty, some).count() == 0


def test_few_documents_say_little_about_a_site(spark):
    rows = [(i, "good", "a", 0.9) for i in range(50)] + [(i, "bad", "a", 0.2) for i in range(50, 100)] + [(100, "one", "a", 0.2), (101, None, None, 0.9)]
    found = {x.doc_id: x for x in quality.site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, chance double")).collect()}
    assert len(found) == len(rows)
    assert found[0].host_chance > found[101].host_chance > 0.5 > found[50].host_chance
    assert found[100].host_chance > found[50].host_chance
    assert found[0].quality > 0.9 and found[50].quality < 0.2


def test_losses_by_counting(spark, monkeypatch):
    """The score of a text from counts of words and pairs in all other texts, in plain Python."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    texts = ["Ab ab, cd ab.", "xy z xy z xy", "", "ab cd 12", "cd ab ef", None, "日本の本", "cd ab cd"]
    targets = spark.createDataFrame([(0, "x"), (0, "y"), (4, "z"), (7, "z")], "doc_id long, text string")
    found = {x.doc_id: x for x in language_model.cross_entropy_differences(documents(spark, texts), targets).collect()}
    split = [["ab", "ab", ",", "cd", "ab", "."], ["xy", "z", "xy", "z", "xy"], [], ["ab", "cd", "12"], ["cd", "ab", "ef"], [], ["日", "本", "の", "本"], ["cd", "ab", "cd"]]
    pairs = [list(zip(["", *x], [*x, ""], strict=True)) if x else [] for x in split]
    vocabulary = len({word for x in pairs for _, word in x})

    def chance(pair, seen, scale, size):
        words = [word for _, word in seen]
        alone = (scale * words.count(pair[1]) + 1) / (size + vocabulary)
        return (max(scale * seen.count(pair) - 0.5, 0) + 20 * alone) / (scale * words.count(pair[0]) + 20)

    for i, own in enumerate(pairs):
        rest, target = (sum((pairs[j] for j in chosen if j != i), []) for chosen in (range(len(pairs)), (0, 4, 7)))
        losses = [math.log(chance(x, rest, len(target) / len(rest), len(target)) / chance(x, target, 1, len(target))) for x in own]
        assert found[i].n_tokens == len(split[i])
        assert found[i].score == pytest.approx(np.mean(losses) if losses else 0, abs=1e-9)


def test_scores_do_not_depend_on_blocks(spark):
    """Each block counts for itself; only the size of the vocabulary is an estimate."""
    rng = random.Random(8)
    known = words(rng, 400)
    rows = [(i, " ".join(rng.choices(known, k=40)), False, 0) for i in range(60)] + [(i, None, True, 0) for i in range(0, 60, 3)]
    whole = pa.Table.from_pylist([dict(zip(("doc_id", "text", "names_target", "block"), x, strict=True)) for x in rows])

    def scores(blocks):
        number = pa.compute.subtract(whole["doc_id"], pa.compute.multiply(pa.compute.divide(whole["doc_id"], blocks), blocks))
        parts = [whole.filter(pa.compute.equal(number, i)).set_column(3, "block", pa.array([i] * pa.compute.sum(pa.compute.equal(number, i)).as_py())) for i in range(blocks)]
        counts = pa.concat_tables([language_model._counted(x, blocks) for x in parts])
        totals = pa.concat_tables([language_model._summed(counts.filter(pa.compute.equal(counts["range"], i))) for i in range(blocks)])
        out = {}
        for i, x in enumerate(parts):
            doc_id, _, found = language_model._scored(x, totals.filter(pa.compute.equal(totals["block"], i)), blocks)
            out |= dict(zip(doc_id.to_pylist(), found, strict=True))
        return out

    one, five = scores(1), scores(5)
    assert one.keys() == five.keys() == set(range(60))
    assert max(abs(one[i] - five[i]) for i in one) < 0.02


def test_words_of_the_targets_count_in_new_order(spark):
    """Made-up texts whose pairs are all new: one of the targets' words, one of the other texts' words."""
    rng = random.Random(4)
    known = list(dict.fromkeys(words(rng, 120)))[:80]
    kinds = known[:40], known[40:]
    # Even steps through a list never put neighbours of the last two texts side by side.
    texts = [" ".join(kind[(start + 2 * i) % 40] for i in range(20)) for start in range(20) for kind in kinds]
    texts += [" ".join(kind[::-3]) for kind in kinds]
    targets = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    found = {x.doc_id: x.score for x in language_model.cross_entropy_differences(documents(spark, texts), targets).collect()}
    assert found[40] < -0.3 < 0.3 < found[41]


def test_word_order_and_unspaced_scripts_tell_texts_apart(spark):
    """Made-up texts of the same words or letters, in the order of the targets or in another."""
    kinds = [("red fox sees big dog", "dog big sees fox red"), ("猫は魚を食べる", "る食べを魚は猫")]
    for like, unlike in kinds:
        texts = [like, unlike] * 20
        targets = spark.createDataFrame([(i,) for i in range(0, 20, 2)], "doc_id long")
        found = {x.doc_id: x.score for x in language_model.cross_entropy_differences(documents(spark, texts), targets).collect()}
        assert max(found[i] for i in range(0, 40, 2)) < min(found[i] for i in range(1, 40, 2)) - 0.3


def accuracy_by_rank(labels, scores):
    ranks = np.argsort(np.argsort(scores)) + 1
    good = labels == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = table(spark, folder, "labels")
    found = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.97
    assert found["predicted"][found["toxic"] == 0].mean() < 0.005
    likeness = language_model.documents_by_target_likeness(spark, folder).join(labels, "doc_id").toPandas()
    assert accuracy_by_rank(likeness["quality"].to_numpy(), -likeness["score"].to_numpy()) > 0.95
    kept = quality.documents_by_quality(spark, folder).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").toPandas()
    assert (kept["kept"] == kept["label"]).mean() > 0.97


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema == schema
        assert 0.8 * before.count() < docs.count() <= before.count()
    packed = corpus_pipeline.run(spark, folder)
    pieces = sorted(packed.collect(), key=lambda x: (x.sequence_id, x.offset))
    assert {x.doc_id for x in pieces} == {x.doc_id for x in docs.collect()}
    assert len({os.path.dirname(x) for x in packed.inputFiles()}) == 1
    written = os.path.dirname(os.path.dirname(packed.inputFiles()[0].removeprefix("file://")))
    assert os.listdir(written) == [str(len(corpus_pipeline.STAGES) - 1)]  # earlier stages are gone
    # Each sequence is its pieces' ids in a row, and its texts can be read from it.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {x.doc_id: x.text for x in docs.collect()}
    sequences = {}
    for x in pieces:
        sequence = sequences.setdefault(x.sequence_id, [])
        assert x.offset == len(sequence)
        sequence += x.ids
        if x.start == 0 and x.ids[-1] == 0 and x.piece == 0 and 0 not in x.ids[:-1]:
            assert tokenizer.decode(x.ids[:-1], skip_special_tokens=False) == texts[x.doc_id]
    assert max(map(len, sequences.values())) <= 2048


def test_pipeline_on_odd_and_empty_documents(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    for docs in (table(spark, folder, "documents"), table(spark, folder, "documents").limit(0)):
        some = docs.count() > 0
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder)
        assert (docs.count() > 0) == some
