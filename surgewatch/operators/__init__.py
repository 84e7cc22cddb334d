"""Analysis operators: pure DataFrame -> DataFrame functions."""
