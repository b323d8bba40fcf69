"""DataFrame transformations that turn raw notes and samples into fact tables."""
