"""Analytics over the fact tables: progress, adherence, load, nutrition, wellbeing and population metrics."""
