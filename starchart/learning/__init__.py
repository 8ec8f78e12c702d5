"""Models for imputing missing values and segmenting patients. They never modify stored values."""
