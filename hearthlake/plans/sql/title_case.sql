list_reduce(
    list_transform(string_split(lower($1), ' '), lambda word: upper(word[1]) || word[2:]),
    lambda text, word: text || ' ' || word)
