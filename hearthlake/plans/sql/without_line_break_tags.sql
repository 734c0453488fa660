regexp_replace(regexp_replace($1, '<br */?>', ' ', 'g'), ' +', ' ', 'g')
