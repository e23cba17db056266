"""Daily return on ad spend (ROAS) and customer acquisition cost (CAC) reporting on Spark."""
