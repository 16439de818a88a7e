"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

from yearloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
