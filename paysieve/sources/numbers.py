"""The number format accepted in CSV fields and JSON strings."""

# ASCII digits with optional sign, decimal point and exponent. Spark's cast is more lenient: it also accepts
# "1d", "0x1p3" and "inf". Possessive quantifiers keep matching time linear on very long input.
DECIMAL_NUMBER = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
