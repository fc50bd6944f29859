"""Text corpus preprocessing for language model training.

Operators take DataFrames, with column names passed as parameters. An output column overwrites any
existing column of the same name, and unrelated columns never affect the result. ``queries`` applies
each operator to the tables in a corpus directory. The rest of the library does not depend on this
package.
"""
