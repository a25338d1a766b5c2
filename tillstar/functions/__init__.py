"""Column expressions: parsing, calendar attributes, fingerprints and labels.

Every function returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them is a Python UDF.
"""
