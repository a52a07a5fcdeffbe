"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its kernels are pickled by value, so
executors need its third-party dependencies installed, but not the package itself.
"""

from moundline.session import pickle_module_by_value

pickle_module_by_value(__name__)
