import collections
import re

from tallyho.llm import phrases

from tables import documents, read, with_odd_rows


def plain_collocations(rows, kept, least=100):
    """The same phrases by counting every run of up to five words."""
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        lower = (text or "").translate({code: code + 32 for code in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for length in range(1, 6):
                counts[lang or "und"].update(zip(*[words[start:] for start in range(length)]))
    found = []
    for lang, uses in counts.items():
        total = sum(count for phrase, count in uses.items() if len(phrase) == 1)
        common = {phrase: count for phrase, count in uses.items() if len(phrase) > 1 and count >= least}
        held = {phrase[start:end] for phrase, count in common.items() for start in range(len(phrase))
                for end in range(start + 2, len(phrase) + 1)
                if end - start < len(phrase) and count >= uses[phrase[start:end]]}
        scores = []
        for phrase in common.keys() - held:
            a = uses[phrase]
            parts = [(uses[phrase[:cut]], uses[phrase[cut:]]) for cut in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * total // (l * r), cut, l, r) for cut, (l, r) in enumerate(parts))
            scores.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank + 1, phrase.decode(), -a, l, r, total, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scores)[:kept])]
    return sorted(found)


def found_in(docs, kept=phrases.KEPT):
    return sorted(map(tuple, phrases.collocations(docs, kept).collect()))


def test_phrases_equal_a_full_count(spark):
    docs = read(spark, "documents", "odd")
    rows = [(row.lang, row.text) for row in docs.collect()]
    assert found_in(docs, 15) == plain_collocations(rows, 15)


def test_repeats_within_phrases_and_fixed_neighbours(spark):
    # Made-up texts: overlapping repeats, phrases that always stand in longer ones, and all kinds of ends.
    texts = ["Ha ha ha ha ha ha, of course not; of\tcourse so. of course", "new york city hall is in new york city",
             "éa Éa éa? a\x0bb a b", "", None]
    docs = documents(spark, texts * 120).selectExpr("*", "if(doc_id % 2 = 0, 'en', null) as lang")
    rows = [(row.lang, row.text) for row in docs.collect()]
    assert len(found_in(docs)) > 5
    for kept in (3, 2000):
        assert found_in(docs, kept) == plain_collocations(rows, kept, 100)


def test_odd_documents(spark):
    docs = documents(spark, ["a b", "word " * 100_000]).selectExpr("*", "'en' as lang")
    odd = with_odd_rows(docs)
    assert found_in(odd) == plain_collocations([(row.lang, row.text) for row in odd.collect()], 2000)
    assert found_in(docs.limit(0)) == []
