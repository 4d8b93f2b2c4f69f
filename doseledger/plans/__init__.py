"""Domain logic, implemented as DataFrame transformations.

Inputs use the library's column names, as provided by `doseledger.sources.tables.Tables`.
"""
