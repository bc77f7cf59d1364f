"""Jobs over the film exports: loads, cleaning, audits, maintenance, reviews and hypotheses."""
