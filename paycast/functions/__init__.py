"""Column expressions: missing-value rules, number grammars, JSON codecs, clocks."""
