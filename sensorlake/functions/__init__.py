"""Column expressions, zone-free time floors and bucketed row positions shared by the operators."""
