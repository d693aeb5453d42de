"""Operators that turn a raw text corpus into training data.

The rest of the library does not depend on this package. All operators handle columns the same way:
unused columns are passed through or dropped, as documented per operator, and an output column
overwrites any input column with the same name.

Operators that compare rows scan their input multiple times and recompute it on executor loss.
Pass a stored table or a checkpoint so that the rows and their order are stable across scans.
"""
