"""Reading raw inputs and writing published outputs."""
