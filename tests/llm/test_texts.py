"""Operators on documents, against brute force and round trips.  All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightrisk.llm import linking, personal_data, toxicity
from flightrisk.llm.bpe import BytePairCodec, bpe_functions
from flightrisk.llm.contamination import contamination
from flightrisk.llm.language_id import learn_profiles
from flightrisk.llm.queries import tokenizer_file
from flightrisk.llm.shingles import superminhash
from flightrisk.llm.token_files import LibraryEncoder, from_planes, read_token_files, to_planes, write_token_files

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "he", "ji") for b in ("lor", "mek", "nis", "pot", "rug", "sav")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts, **more):
    names = ["doc_id", "text", *more]
    rows = [(i, t, *(m[i] for m in more.values())) for i, t in enumerate(texts)]
    types = ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)])
    return spark.createDataFrame(rows, types).select(*names)


def test_superminhash_estimates_similarity():
    a, b = (np.unique(np.random.default_rng(s).integers(0, 2 ** 63, 900, np.uint64)) for s in (1, 2))
    one, two = np.concatenate([a, b[:300]]), np.concatenate([a, b[300:600]])
    agreed = (superminhash(one, 2000) == superminhash(two, 2000)).mean()
    assert abs(agreed - 900 / 1500) < 0.04
    assert np.isfinite(superminhash(a[:1], 180)).all()


@pytest.fixture
def small_tasks(monkeypatch):
    """Blocks that are larger than what one task may hold."""
    monkeypatch.setattr(linking, "SMALL_GROUP", 64)


def test_contamination_matches_brute_force(spark):
    items = [prose(100, 30), prose(101, 12), "short item here", None, "", prose(102, 10)]
    texts = [None, "", "tiny", prose(1, 200), f"{prose(2, 50)} {items[0].upper()}! {prose(3, 40)}",
             " ".join(items[0].split()[4:14]), " ".join(items[0].split()[4:13]), "x short, ITEM\there y short item",
             f"{items[1]} {items[1]} {items[5]}", "é É " + items[5], "a" * 50_000]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(frame(spark, texts, at=["x"] * len(texts)), bench).collect()}

    def split(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for i, text in enumerate(texts):
        words, hit, of = split(text), set(), set()
        for item, own in enumerate(map(split, items)):
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= {*range(k, k + size)}
                    of.add(item)
        assert got[i] == (len(words), len(hit), sorted(of)), i
    assert contamination(frame(spark, []), bench).count() == 0
    assert contamination(frame(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


ODD_TEXTS = ["", " ", "  a  b ", "a\n \n  b\t c", "it's we'll", "x<|endoftext|> y  <|endoftext|>", "½ ² 12 ٣", "\x1c\x1f \x85z",
             "naïve 🙂🙂 ́e", "ab" * 4000, " " * 3000, "日本語" * 50, "a.b,c;d!?  --"]


def test_byte_pairs_equal_the_library():
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    library, own, chunked = Tokenizer.from_str(definition), BytePairCodec(definition), LibraryEncoder(definition)
    pick = random.Random(5)
    texts = ODD_TEXTS + ["".join(pick.choices([*" \n\tab'sl.1é", "<|endoftext|>"], k=25)) for _ in range(500)]
    ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in (own, chunked):
        assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)] == ids
        assert [np.frombuffer(encoder.encode([text])[0], np.int32).tolist() for text in texts] == ids
        assert encoder.encode([]) == []
    flat = np.array([i for x in ids for i in x])
    assert own.decode(flat, np.array([len(x) for x in ids])) == [library.decode(x, skip_special_tokens=False) for x in ids]
    assert own.decode(np.array([-1, 10 ** 6]), np.array([2, 0])) == ["", ""]
    word = np.frombuffer(b"internationalisation" * 5, np.uint8)
    (_, merged), = own.merge(word[None])
    assert merged[0].tolist() == own.merge_long(own._byte_ids[word].tolist())


def test_long_texts_are_cut_between_words():
    with open(tokenizer_file(), encoding="utf-8") as file:
        own = BytePairCodec(file.read())
    text = prose(9, 900_000) + "  é'll " * 9
    whole = b"".join(own.encode([part if i == 0 else " " + part for i, part in enumerate(text[:1_000_000].split(" "))]))
    assert own.encode([text[:1_000_000]])[0] == whole
    ids = np.frombuffer(own.encode([text])[0], np.int32)
    assert own.decode(ids, np.array([len(ids)])) == [text]


def test_byte_pair_columns(spark):
    encode, decode = bpe_functions(spark, tokenizer_file())
    docs = frame(spark, [None, *ODD_TEXTS], ids=["clash"] * (len(ODD_TEXTS) + 1))
    back = docs.select("text", encode("text").alias("codes")).select("text", "codes", decode("codes").alias("back")).collect()
    assert [r.back for r in back] == [r.text or "" for r in back] and back[0].codes == []
    assert docs.limit(0).select(decode(encode("text"))).collect() == []


def test_token_files_round_trip(spark, scratch):
    ids = np.array([0, 1, 255, 256, 70_000, 2 ** 32 - 1], np.uint32)
    assert from_planes(to_planes(ids)).tolist() == ids.tolist()
    texts = [None, *ODD_TEXTS, prose(7, 60_000), "last"]
    write_token_files(frame(spark, texts).orderBy("text"), tokenizer_file(), scratch, end_id=2)
    library, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, text in zip(read_token_files(spark, scratch).orderBy("doc_id").collect(), texts, strict=True):
        expected = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    write_token_files(frame(spark, []), tokenizer_file(), f"{scratch}-none", end_id=2)
    assert read_token_files(spark, f"{scratch}-none").collect() == []


def test_languages(spark):
    vowels = {"north": "ae", "south": "ou"}
    speak = lambda lang, seed: "".join(random.Random(seed).choice("bdk") + random.Random(seed * 7 + i).choice(vowels[lang]) +
                                       (" " if i % 3 == 2 else "") for i in range(60))
    langs = ["north", "south"] * 10
    docs = frame(spark, [speak(lang, i) for i, lang in enumerate(langs)], lang=langs)
    profiles = learn_profiles(docs)
    asked = frame(spark, [speak("north", 99), speak("south", 98), None, "", "12 34 !", "x" * 100_000])
    got = [r[0] for r in asked.select(profiles.predict("text")).collect()]
    assert [r.lang for r in got[:5]] == ["north", "south", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got) and got[5].lang in vowels
    nothing = learn_profiles(docs.limit(0))
    assert {r[0].lang for r in asked.select(nothing.predict("text")).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    texts = [prose(i, 80) + (" you grubwort " + prose(i + 999, 20) if i % 3 == 0 else "") for i in range(240)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    scores = [r[0] for r in docs.select(toxicity.train(docs, labels).score("text")).collect()]
    assert all((s >= 0.7) == (i % 3 == 0) for i, s in enumerate(scores) if i >= 160)
    one_kind = toxicity.train(docs, labels.where("toxic = 0"))
    assert all(0 <= r[0] < 0.1 for r in frame(spark, [None, "", "x" * 50_000]).select(one_kind.score("text")).collect())
    assert toxicity.train(docs.limit(0), labels.limit(0)).intercept == 0


BASE = {  # the plain patterns that the linear ones stand for
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(kind, text):
    out = []
    for m in re.finditer(BASE[kind], text or ""):
        digits = re.sub("[^0-9]", "", m[0])
        luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or \
                kind == "phone" and 9 <= len(digits) <= 15 or kind == "card" and 13 <= len(digits) <= 19 and luhn:
            out.append(m.span())
    return out


def test_base_spans_match_plain_patterns(spark):
    pick = random.Random(3)
    texts = [None, "", "🙂 a.b@c.de é x@y", "a@b.c+d@e.f@g.h", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111 1111 1111",
             "+49 (30) 1234-5678 +1", "7" * 20_000, "1 " * 5_000, "a" * 20_000 + "@" + "b" * 20_000]
    texts += ["".join(pick.choices("ab@.1234 -+()é", k=60)) for _ in range(400)]
    docs = frame(spark, texts, email=["clash"] * len(texts))
    found = personal_data.personal_data(docs, personal_data.SecretClassifier([], -1.0), prefix="found_").collect()
    for row in found:
        for kind in personal_data.BASE_KINDS:
            assert [(s.start, s.stop) for s in row[f"found_{kind}"]] == plain_spans(kind, row.text), (kind, row.text)


def test_secrets_are_learned_and_redacted(spark):
    # made-up secrets beside made-up names that only look similar
    texts = [f"set password=ab{i}4cd9e7f{i}a8b12c now" for i in range(10, 40)]
    texts += [f"see photo/Holiday{i}InBergdorfSummer there" for i in range(10, 40)]
    docs = frame(spark, [*texts, "write to jo@example.com or 10.0.0.1", None], secret=["clash"] * 62)
    clean = [r.text for r in personal_data.redact(docs, personal_data.train(docs)).orderBy("doc_id").collect()]
    assert clean[:30] == ["set password=[SECRET] now"] * 30 and clean[30:60] == texts[30:]
    assert clean[60:] == ["write to [EMAIL] or [IP]", None]
    assert personal_data.redact(docs.limit(0), personal_data.train(docs.limit(0))).columns == docs.columns


def test_secrets_of_many_shapes(spark):
    # all secrets are made up for this test
    pick = random.Random(8)
    sign = lambda n, signs="abcdefghijkmnpqrstuvwxyzABCDEFGH0123456789": "".join(pick.choices(signs, k=n))
    hexed = lambda n: sign(n, "0123456789abcdef")
    shapes = [lambda: f"token: ghp_{sign(36)}", lambda: f"api key=ab_live_{sign(24)}", lambda: "password: hunter2",
              lambda: f"secret={'-'.join(map(hexed, (8, 4, 4, 4, 12)))}", lambda: f"token={hexed(40)}"]
    secrets = [f"set {shapes[i % 5]()} now" for i in range(100)]
    harmless = [f"the key idea of photo/Holiday-{i}-in-Bergdorf, a token gesture" for i in range(100)]
    docs = frame(spark, secrets + harmless)
    clean = [r.text for r in personal_data.redact(docs, personal_data.train(docs)).orderBy("doc_id").collect()]
    assert clean[:100] == [re.sub("([:=] ?).* now", r"\1[SECRET] now", text) for text in secrets]
    assert clean[100:] == harmless
