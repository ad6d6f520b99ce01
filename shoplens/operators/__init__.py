"""DataFrame building blocks: relational steps, integrity rules, cleaning, validated changes."""
