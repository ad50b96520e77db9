"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and one thin query
``(spark, base_dir) -> DataFrame`` that applies it to the whole ``documents``
(or ``conversations``) table. Nothing else in the library imports this
package.
"""
