"""Market basket analysis: product pairs, the co-purchase graph and frequent category itemsets."""
