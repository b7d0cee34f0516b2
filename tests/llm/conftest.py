import pytest
import tiktoken

from panelworks.llm.bpe import SPLIT_PATTERN
from panelworks.llm.frames import MAX_BROADCAST_SETTING
from panelworks.llm.queries import load_multilingual_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="session")
def library_encode(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "multi", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins to exercise the query plans used when neither side is small enough to broadcast."""
    settings(
        {MAX_BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
