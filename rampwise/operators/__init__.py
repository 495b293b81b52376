"""General-purpose DataFrame operators that remain exact and distributed under heavy key skew."""
