import pytest
from made_texts import ODD_TEXTS, prose


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with clashing extra columns: copies, near copies, odd texts and repeated rows."""
    rows = [(k, prose(k, 120 + k)) for k in range(40)]
    rows += [(100 + k, prose(1, 121)) for k in range(5)]
    for k in range(12):
        words = prose(2, 400).split()
        words[30 * k] = "changed"
        rows.append((200 + k, " ".join(words)))
    rows += [(300 + k, text) for k, text in enumerate(ODD_TEXTS)]
    rows += [(3, prose(3, 123)), (301, "")]
    schema = "doc_id long, text string, n long, node long, key string, kept boolean, m string, digest string"
    return spark.createDataFrame([(i, t, 1, None, "k", None, "m", None) for i, t in rows], schema).repartition(3)


@pytest.fixture(scope="session")
def texts(documents):
    return [(row.doc_id, row.text) for row in documents.select("doc_id", "text").collect()]
