import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with the other columns of the table filled in."""
    def make(rows):
        full = [(i, t, "en", None if t is None else "web", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT_COLUMNS).repartition(3)

    return make


def groups(nodes, linked):
    """Smallest member of each node's group, where linked(a, b) tells whether two nodes are joined."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {n: top(n) for n in nodes}
