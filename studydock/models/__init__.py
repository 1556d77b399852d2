"""Models trained on stored studies to predict duration, early termination and MeSH headings."""
