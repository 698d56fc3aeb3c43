"""DataFrame transformations.

Operators expect the warehouse column names and read only the columns they need, so each operator
works on any trip table. ``adapters`` maps other source schemas to those names.
"""
