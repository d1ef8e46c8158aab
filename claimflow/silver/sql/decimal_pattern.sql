-- A decimal number with optional exponent and outer spaces.
' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
