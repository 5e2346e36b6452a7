"""The warehouse plans: silver tables, the star, analyses, reports and quality checks."""
