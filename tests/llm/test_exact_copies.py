import hashlib
import string
from collections import defaultdict

from viatico.llm import exact_copies, queries

from tests.llm.conftest import CLASHING, clashing_row

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def folded(text):
    return (text or "").translate(FOLD)


def index(spark, folder):
    return exact_copies.DigestIndex(spark, f"{folder}/index", buckets=4)


def test_groups_of_odd_texts(spark, odd_docs, scratch_dir):
    rows = exact_copies.digests(odd_docs)
    known = index(spark, scratch_dir)
    known.add(rows)
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[folded(r.text)].append(r.doc_id)
    found = known.groups(rows).collect()
    assert len(found) == odd_docs.count()
    by_digest = {hashlib.sha256(text.encode()).digest(): ids for text, ids in groups.items()}
    for r in found:
        ids = by_digest[bytes(r.digest)]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_only_ascii_letters_are_folded(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "ÉCOLE Straße"), (2, "École straße"), (3, "École STRASSE"), (4, "Kelvin"), (5, "kelvin"),
                                  (6, "éCOLE straße")], "doc_id long, text string")
    stay = exact_copies.drop_copies(docs, index(spark, scratch_dir))
    assert sorted(r.doc_id for r in stay.collect()) == [2, 3, 4, 5, 6]


def test_later_deliveries_bring_new_texts_only(spark, scratch_dir):
    schema = CLASHING
    first = spark.createDataFrame([clashing_row(1, "a b"), clashing_row(2, "A B"), clashing_row(3, None)], schema)
    second = spark.createDataFrame([clashing_row(9, "a B"), clashing_row(10, ""), clashing_row(11, "new"),
                                    clashing_row(11, "new"), clashing_row(11, "also new"), clashing_row(None, "no id")], schema)
    known = index(spark, scratch_dir)
    assert sorted(r.doc_id for r in exact_copies.drop_copies(first, known).collect()) == [2, 3]
    again = index(spark, scratch_dir)  # as a later job opens it
    assert again.buckets == 4 and again.table().count() == 2
    stay = exact_copies.drop_copies(second, again)
    assert stay.columns == second.columns
    assert sorted((r.doc_id or 0, r.text) for r in stay.collect()) == [(0, "no id"), (11, "also new"), (11, "new")]
    # A delivery that is repeated after a failure changes nothing.
    before = again.table().count()
    again.add(exact_copies.digests(second))
    assert again.table().count() == before == 5


def test_index_is_not_shuffled(spark, scratch_dir, odd_docs):
    known = index(spark, scratch_dir)
    texts = exact_copies.digests(odd_docs)
    known.add(texts)
    joined = texts.join(known.table().hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    planned = joined._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange") == 1 and "Bucketed: true" in planned


def test_no_documents(spark, no_docs, scratch_dir):
    assert exact_copies.drop_copies(no_docs, index(spark, scratch_dir)).count() == 0


def test_registered_query(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    groups = defaultdict(list)
    for r in docs:
        groups[folded(r.text)].append(r.doc_id)
    expected = {(r.doc_id, max(groups[folded(r.text)]), len(groups[folded(r.text)]), r.doc_id == max(groups[folded(r.text)]),
                 hashlib.sha256(folded(r.text).encode()).hexdigest()) for r in docs}
    assert {tuple(r) for r in queries.exact_copy_groups(spark, small_dir).collect()} == expected
