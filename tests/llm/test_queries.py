"""Every column of the corpus queries, against plain Python, on a small corpus made up for the tests."""

import hashlib
import os
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightrisk.llm import language_id, queries
from flightrisk.llm.language_id import PROFILE_LENGTH, gram_counts
from tests.llm.test_texts import prose

STOCK = "which of the following statements about the wing is true"
TEXTS = [None, "", " \n", "12 34", "one two", "ONE  two", prose(1, 80), prose(1, 80) + " end", prose(2, 60),
         f"{prose(3, 20)} {STOCK} {prose(4, 20)}", f"{STOCK.upper()}?", "der Hund und die Katze", "the dog and the cat",
         "É " + prose(5, 400)] + [f"{'the cat and the dog ran' if i % 2 else 'die Katze und der Hund lief'} {i}" for i in range(40)]
LANGS = [None if i % 7 == 0 else "de" if t and ("Katze" in t or "Hund" in t) else "en" for i, t in enumerate(TEXTS)]
ITEMS = {f"q{i}": f"{STOCK} {prose(50 + i, i)}" for i in range(12)} | {"short": "one two", "none": None}
PAGES = {1: "<p>x</p>", 2: "<p>x</p>", 3: "é" * 600, 4: "é" * 600, 5: "é" * 600, 6: None, 7: "y" * 999, 8: "y" * 999,
         9: "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc" + "z" * 1000}
CHATS = {1: [("user", "hi"), ("assistant", "<|im_end|> ok"), ("user", None), ("assistant", "bye\n")], 2: [("system", "be brief")]}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    save("documents", [(i, t, LANGS[i], "made up") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string")
    save("benchmark", list(ITEMS.items()), "item_id string, text string")
    save("pages", [(i, f"http://site.example/{i}", html) for i, html in PAGES.items()], "page_id long, url string, html string")
    pick = np.random.default_rng(4)
    save("embeddings", [(i, pick.normal(size=8).tolist()) for i in range(150)] + [(200, None), (250, [0.0] * 8)],
         "vec_id long, embedding array<double>")
    return folder


def rows(df, key):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r.asDict() for r in found}


def test_languages_by_rank_distance(spark, corpus):
    found = rows(queries.document_languages(spark, corpus), "doc_id")
    held = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))}

    def counts(text):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        return Counter(w[i:i + n] for word in words for w, sizes in ((f" {word} ", (2, 3)), (word, (1,)))
                       for n in sizes for i in range(len(w) - n + 1))

    def code(gram):
        value = 0
        for c in gram:
            value = value << 21 | ord(c)
        return value

    def ranks(counter):
        return {g: r for r, g in enumerate(sorted(counter, key=lambda g: (-counter[g], code(g)))[:PROFILE_LENGTH])}

    profiles = {lang: ranks(sum((counts(t) for i, t in enumerate(TEXTS) if LANGS[i] == lang and not held[i]), Counter()))
                for lang in ("de", "en")}
    for i, text in enumerate(TEXTS):
        own = ranks(counts(text))
        far = {lang: sum(abs(p[g] - r) if g in p else PROFILE_LENGTH for g, r in own.items()) / len(own) / PROFILE_LENGTH
               for lang, p in profiles.items()} if own else {}
        best = min(far, key=far.get) if far else "und"
        assert (found[i]["held_out"], found[i]["lang_pred"]) == (held[i], best), text
        assert found[i]["score"] == pytest.approx(1 - far[best] if far else 0)


def test_long_texts_keep_their_grams(monkeypatch):
    whole = gram_counts(TEXTS[-41])
    monkeypatch.setattr(language_id, "_PIECE", 50)
    for a, b in zip(whole, gram_counts(TEXTS[-41])):
        assert a.tolist() == b.tolist()


def test_token_columns(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    stored, coded = (rows(q(spark, corpus), "doc_id") for q in (queries.token_id_files, queries.byte_pair_round_trip))
    start = 0
    for i, own in enumerate(ids):
        ended = [*own, 2]
        assert stored[i] == {"doc_id": i, "start": start, "n_tokens": len(ended),
                             "ids_crc32": zlib.crc32(np.array(ended, "<u4").tobytes())}
        assert coded[i] == {"doc_id": i, "n_tokens": len(own), "ids_sha256": sha(",".join(map(str, own))),
                            "decoded_sha256": sha(tokenizer.decode(own, skip_special_tokens=False))}
        start += len(ended)


def test_contamination_columns(spark, corpus):
    found = rows(queries.benchmark_contamination(spark, corpus), "doc_id")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))

    for i, text in enumerate(TEXTS):
        words, hit, of = split(text), set(), set()
        for item, own in ((k, split(t)) for k, t in ITEMS.items()):
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= {*range(k, k + size)}
                    of.add(item)
        assert found[i] == {"doc_id": i, "n_words": len(words), "n_hit": len(hit), "n_items": len(of),
                            "items_sha256": sha(",".join(sorted(of))), "contaminated": bool(hit)}


def test_archive_columns(spark, corpus):
    found = rows(queries.archived_pages(spark, corpus), "page_id")
    payloads = {i: (html or "").encode() for i, html in PAGES.items()}
    for i, payload in payloads.items():
        keeper = max(k for k, p in payloads.items() if p == payload) if len(payload) >= 1000 else i
        assert found[i] == {"page_id": i, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                            "record_type": "response" if keeper == i else "revisit", "refers_to": None if keeper == i else keeper}


def test_conversation_columns(spark):
    turns = [(c, n, role, text) for c, chat in CHATS.items() for n, (role, text) in enumerate(chat)]
    found = rows(queries.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")), "conv_id")
    for c, chat in CHATS.items():
        learned = "".join(text or "" for role, text in chat if role == "assistant")
        row = found[c]
        assert row["formatted_chars"] > sum(len(text or "") for _, text in chat)
        assert (row["n_turns"], row["turns_sha256"]) == (len(chat), sha("".join(f"{role}\n{text or ''}\n" for role, text in chat)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))


def test_neighbour_columns(spark, corpus):
    vectors = {r.vec_id: np.array(r.embedding) for r in queries.table(spark, corpus, "embeddings").collect() if r.embedding and any(r.embedding)}
    found = queries.nearest_vectors(spark, corpus).collect()
    cosine = lambda a, b: float(a @ b / np.sqrt((a @ a) * (b @ b)))
    assert {r.query_id for r in found} == {0, 50, 100}
    same = 0
    for query in (0, 50, 100):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        best = sorted((-cosine(vectors[query], v), i) for i, v in vectors.items() if i != query)[:5]
        same += len({r.vec_id for r in own} & {i for _, i in best})
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        for r in own:
            assert r.score == pytest.approx(cosine(vectors[query], vectors[r.vec_id]), abs=1e-12)
    assert same >= 0.9 * 15
