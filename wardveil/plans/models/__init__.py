"""Models for lab patient record linkage and delivery lead time prediction."""
