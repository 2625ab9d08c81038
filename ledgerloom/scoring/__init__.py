"""Financial health scoring: six dimension scores, their weighted sum, and generated pros and cons."""
