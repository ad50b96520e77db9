import random
from collections import Counter

from orelytics.llm.spelling_variants import count_words, document_words, near_words, with_forms


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_forms_equal_all_pairs(spark, scratch_dir):
    draw = random.Random(11)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 9))): draw.choice([1, 2, 5, 9, 60, 400]) for _ in range(400)}
    words |= {"x" * 3000: 5, "x" * 3001: 50}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(near[word], key=lambda other: (-words[other], other)) for word in words if near[word]}
    form = {word: other for word, other in best.items() if words[other] >= 5 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    for tile in (512, 4):  # whole groups, and groups cut into tiles
        assert {tuple(r) for r in with_forms(table, f"{scratch_dir}/{tile}", tile=tile).collect()} == want
    pairs = near_words(table, 4).select("word", "near").collect()
    assert len(pairs) == len(set(pairs))


def test_words_of_odd_texts(spark):
    # Made-up texts; capitals with accents stay as they are, digits and other scripts end a word.
    texts = ["Zürich ÉCOLE École x2y", None, "", "шахта iron-ORE", "Zürich"]
    rows = document_words(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert Counter(r.word for r in rows.collect()) == Counter("zürich École École x y iron ore zürich".replace("École", "\u00c9cole").split())
    assert {tuple(r) for r in count_words(rows, min_length=6, min_count=2).collect()} == {("zürich", 2)}


def test_no_words(spark, scratch_dir):
    assert with_forms(spark.createDataFrame([], "word string, n bigint"), scratch_dir).collect() == []
