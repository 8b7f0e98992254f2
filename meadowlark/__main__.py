from meadowlark.cli import main

main()
