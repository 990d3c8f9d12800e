"""Column expressions: parsing trip text into typed values and the validation rule."""
