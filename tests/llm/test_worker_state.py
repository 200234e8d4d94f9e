"""Test that worker state is cached per operator and released when the active operator changes."""

import weakref

from postsieve.llm import queries
from postsieve.llm.byte_bpe import Codec
from postsieve.llm.vocabulary import Vocabulary, library_encoder
from postsieve.llm.worker_state import worker_cache, activate_operator


def test_encoder_is_cached_until_operator_changes():
    vocabulary = Vocabulary.read(queries.BYTE_VOCABULARY)
    activate_operator("measuring")
    encoder = library_encoder(vocabulary)
    activate_operator("measuring")
    assert library_encoder(vocabulary) is encoder
    activate_operator("encoding")
    assert library_encoder(vocabulary) is not encoder


def test_state_with_reference_cycles_is_freed_when_operator_changes():
    get_codec = worker_cache(maxsize=1)(Codec)
    activate_operator("encoding")
    codec_ref = weakref.ref(get_codec(Vocabulary.read(queries.BYTE_VOCABULARY)))
    assert codec_ref() is not None
    activate_operator("measuring")
    assert codec_ref() is None
