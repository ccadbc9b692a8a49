"""The analytics, one module per subject. Every operator takes DataFrames
and parameters and returns a lazy DataFrame; nothing here collects
customer-sized data."""
